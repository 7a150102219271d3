"""Analytics over the current state of PRs and issues.

All of these start from one latest copy per id (``hubstar.plans.current``),
then aggregate by label, milestone, repository, author, week or day. Every
aggregate is a partial (map-side) plus final hash aggregate; windows only run
over already-aggregated rows (per repo and week, per repo and day), whose size
is bounded by the calendar, not by the data. Exact medians and nearest-rank
percentiles come from ``hubstar.operators.ranks``, which selects them among
counted values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubstar.functions.timestamps import (
    MICROS_PER_DAY, hours_between, month_start, parse_utc, utc_date_of_text, utc_date_of_timestamp,
    week_monday,
)
from hubstar.functions.urls import repo_of
from hubstar.operators.ranks import medians, nearest_rank_percentiles
from hubstar.plans import sqltext as sq
from hubstar.plans.current import as_instant, latest_facts
from hubstar.plans.links import pr_issue_link_coverage
from hubstar.session import materialize
from hubstar.plans.warehouse import dim_labels_latest, dim_milestones_latest


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _sum0(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def _latest_pr_facts(prs: DataFrame, *names: str) -> DataFrame:
    """(id, *names) of the latest PR copies; label_ids are the distinct non-null ids of a PR's labels."""
    facts = {
        "repo": repo_of("url"), "author_login": F.col("user.login"), "user_type": F.col("user.type"),
        "milestone_id": F.col("milestone.id"),
        "label_ids": F.array_distinct(F.filter(F.col("labels.id"), lambda x: x.isNotNull())),
        "labelled": F.coalesce(F.size("labels") > 0, F.lit(False)),
        "reviewers": F.array_distinct(F.filter(F.col("requested_reviewers.login"), lambda x: x.isNotNull())),
        "teams": F.transform("requested_teams", lambda t: F.struct(t["id"].alias("id"), t["slug"].alias("slug"))),
        "created_text": F.col("created_at"), "closed_text": F.col("closed_at"),
        **{f"{c}_ts": parse_utc(f"{c}_at") for c in ("created", "updated", "merged")},
    }
    return latest_facts(prs, **{n: facts.get(n, F.col(n)) for n in names})


def prs_per_label(prs: DataFrame) -> DataFrame:
    """PRs carrying each label now, with open and merged counts and the label's current name."""
    per = _latest_pr_facts(prs, "state", "merged", "label_ids").select(
        "id", "state", "merged", F.explode("label_ids").alias("label_id"))
    counts = per.groupBy("label_id").agg(
        F.count(F.lit(1)).alias("prs"),
        _count_if(F.col("state") == "open").alias("open_prs"),
        _count_if(F.col("merged")).alias("merged_prs"),
    )
    names = dim_labels_latest(prs).select(F.col("id").alias("label_id"), "name")
    return counts.join(names, "label_id", "left").select(
        "label_id", "name", "prs", "open_prs", "merged_prs")


def label_merge_stats(prs: DataFrame) -> DataFrame:
    """Merge rate and exact median hours to merge of closed PRs, per label."""
    closed = _latest_pr_facts(prs, "state", "merged", "label_ids", "created_ts", "merged_ts").where(
        F.col("state") == "closed")
    per = closed.select(
        "merged", F.explode("label_ids").alias("label_id"),
        F.when(F.col("merged") & F.col("created_ts").isNotNull() & F.col("merged_ts").isNotNull(),
               hours_between("created_ts", "merged_ts")).alias("hours"),
    )
    per = materialize(per, "label-merge-hours")
    stats = per.groupBy("label_id").agg(
        F.count(F.lit(1)).alias("closed_prs"),
        _count_if(F.col("merged")).alias("merged_prs"),
        (_count_if(F.col("merged")) / F.count(F.lit(1))).alias("merge_rate"),
    )
    med = medians(per.where(F.col("hours").isNotNull()), "label_id", "hours", "median_hours_to_merge")
    return stats.join(med, "label_id", "left").select(
        "label_id", "closed_prs", "merged_prs", "merge_rate", "median_hours_to_merge")


def max_updated_at(prs: DataFrame) -> DataFrame:
    """One-row frame: the greatest parseable updated_at over all PR rows."""
    return prs.agg(F.max(parse_utc("updated_at")).alias("as_of"))


def _instant_or_latest(prs: DataFrame, as_of: str | dt.datetime | None) -> Column:
    """``as_of`` as a literal instant, or the greatest parseable updated_at of ``prs``.

    The default is one scalar aggregate evaluated before the main plan, so the
    main plan filters against a constant rather than joining a one-row frame.
    """
    if as_of is not None:
        return as_instant(as_of)
    value = max_updated_at(prs).first()["as_of"]
    return F.lit(value).cast("timestamp")


def milestone_progress(prs: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Counters, percent complete, due date and overdue flag from each milestone's latest copy."""
    now = _instant_or_latest(prs, as_of)
    m = dim_milestones_latest(prs)
    total = F.col("open_issues") + F.col("closed_issues")
    due = parse_utc("due_on")
    return m.select(
        F.col("id").alias("milestone_id"), repo_of("url").alias("repo"), "title", "state",
        "open_issues", "closed_issues",
        F.when(total > 0, F.lit(100.0) * F.col("closed_issues") / total).alias("percent_complete"),
        due.alias("due_on"),
        F.coalesce((F.col("state") == "open") & (due < now), F.lit(False)).alias("overdue"),
    )


def milestone_pr_summary(prs: DataFrame) -> DataFrame:
    """PRs targeting each milestone now, by state, with their total churn."""
    latest = _latest_pr_facts(prs, "milestone_id", "state", "merged", "additions", "deletions").where(F.col("milestone_id").isNotNull())
    return latest.groupBy("milestone_id").agg(
        F.count(F.lit(1)).alias("prs"),
        _count_if(F.col("state") == "open").alias("open_prs"),
        _count_if(F.col("merged")).alias("merged_prs"),
        _count_if((F.col("state") == "closed") & ~F.coalesce(F.col("merged"), F.lit(False)))
        .alias("closed_unmerged"),
        _sum0("additions").alias("additions"),
        _sum0("deletions").alias("deletions"),
    )


def _merged_hours(prs: DataFrame) -> DataFrame:
    latest = _latest_pr_facts(prs, "repo", "merged", "created_ts", "merged_ts")
    merged = latest.where(F.col("merged") & F.col("created_ts").isNotNull()
                          & F.col("merged_ts").isNotNull())
    return merged.select("id", "repo", hours_between("created_ts", "merged_ts").alias("hours"))


def time_to_merge_by_repo(prs: DataFrame) -> DataFrame:
    """Exact count, mean and nearest-rank p50/p90 of hours to merge per repository."""
    hours = materialize(_merged_hours(prs), "merge-hours")
    stats = hours.groupBy("repo").agg(F.count(F.lit(1)).alias("merged_prs"), F.avg("hours").alias("mean_hours"))
    pct = nearest_rank_percentiles(hours, "repo", "hours", [50, 90]).select(
        "repo", F.col("p50").alias("p50_hours"), F.col("p90").alias("p90_hours"))
    return stats.join(pct, "repo").select("repo", "merged_prs", "mean_hours", "p50_hours", "p90_hours")


def pr_size_distribution(prs: DataFrame) -> DataFrame:
    """PR counts per repository and size bucket of additions + deletions."""
    latest = _latest_pr_facts(prs, "repo", "additions", "deletions")
    size = F.col("additions") + F.col("deletions")
    bucket = (F.when(F.col("additions").isNull() | F.col("deletions").isNull(), "unknown")
              .when(size < 10, "XS").when(size < 100, "S").when(size < 500, "M")
              .when(size < 1000, "L").otherwise("XL"))
    return latest.groupBy("repo", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("prs"))


#: What the list of stale PRs shows of each.
STALE_FACTS = ("repo", "number", "author_login", "draft", "state", "updated_ts")


def stale_open_pull_requests(prs: DataFrame, as_of: str | dt.datetime | None = None,
                             idle_days: int = 30) -> DataFrame:
    """Open PRs idle for more than ``idle_days`` days before ``as_of``, oldest first."""
    now = _instant_or_latest(prs, as_of)
    return _stale(_latest_pr_facts(prs, *STALE_FACTS), now, idle_days).orderBy(F.desc("days_idle"), "id")


def _stale(latest: DataFrame, now: Column, idle_days: int) -> DataFrame:
    idle_us = F.unix_micros(now) - F.unix_micros("updated_ts")
    stale = latest.where((F.col("state") == "open") & F.col("updated_ts").isNotNull()
                         & (idle_us > F.lit(idle_days * MICROS_PER_DAY)))
    return stale.select(
        "id", "repo", "number", "author_login", "draft",
        F.floor(idle_us / F.lit(MICROS_PER_DAY)).cast("bigint").alias("days_idle"),
    )


def review_requests_per_reviewer(prs: DataFrame) -> DataFrame:
    """Open PRs waiting on each requested reviewer, across how many repos, since when."""
    latest = _latest_pr_facts(prs, "repo", "state", "created_ts", "reviewers").where(F.col("state") == "open")
    per = latest.select("id", "repo", "created_ts", F.explode("reviewers").alias("reviewer_login"))
    return per.groupBy("reviewer_login").agg(
        F.count(F.lit(1)).alias("open_prs"),
        F.countDistinct("repo").alias("repos"),
        F.min("created_ts").alias("oldest_created_at"),
    )


def team_review_load(prs: DataFrame) -> DataFrame:
    """Open PRs waiting on each requested team and across how many repositories."""
    latest = _latest_pr_facts(prs, "repo", "state", "teams").where(F.col("state") == "open")
    per = latest.select("id", "repo", F.explode("teams").alias("t"))
    per = per.where(F.col("t.id").isNotNull())
    return per.groupBy(F.col("t.id").alias("team_id")).agg(
        F.min("t.slug").alias("slug"),
        F.countDistinct("id").alias("open_prs"),
        F.countDistinct("repo").alias("repos"),
    )


def author_monthly_activity(prs: DataFrame) -> DataFrame:
    """PRs opened, merged and churn per author and UTC month of opening."""
    latest = _latest_pr_facts(prs, "author_login", "merged", "additions", "deletions", "created_text", "created_ts").where(
        F.col("created_ts").isNotNull())
    month = month_start(utc_date_of_text("created_text")).alias("month")
    return latest.groupBy("author_login", month).agg(
        F.count(F.lit(1)).alias("opened"),
        _count_if(F.col("merged")).alias("merged"),
        _sum0("additions").alias("additions"),
        _sum0("deletions").alias("deletions"),
    )


def weekly_merge_throughput(prs: DataFrame) -> DataFrame:
    """Merged PRs per repo and week, every week between a repo's first and last merge,
    with a four-week rolling mean that counts empty weeks (and weeks before the first) as 0."""
    latest = _latest_pr_facts(prs, "repo", "merged", "merged_ts").where(
        F.col("merged") & F.col("merged_ts").isNotNull())
    weeks = latest.select("repo", week_monday(utc_date_of_timestamp("merged_ts")).alias("week_start"))
    counts = weeks.groupBy("repo", "week_start").agg(F.count(F.lit(1)).alias("merged"))
    spans = counts.groupBy("repo").agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    spine = spans.select("repo", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS")))
                         .alias("week_start"))
    full = spine.join(counts, ["repo", "week_start"], "left").select(
        "repo", "week_start", F.coalesce("merged", F.lit(0)).cast("bigint").alias("merged"))
    w = Window.partitionBy("repo").orderBy("week_start").rowsBetween(-3, 0)
    return full.withColumn("rolling_4w_avg", F.sum("merged").over(w) / F.lit(4.0))


def label_cooccurrence(prs: DataFrame) -> DataFrame:
    """Number of current PRs carrying each pair of distinct labels (label_a < label_b)."""
    latest = _latest_pr_facts(prs, "label_ids").select(F.array_sort("label_ids").alias("ids"))
    pairs = F.flatten(F.transform(
        "ids", lambda x, i: F.transform(F.slice("ids", i + 2, F.greatest(F.size("ids") - i - 1, F.lit(0))),
                                        lambda y: F.struct(x.alias("label_a"), y.alias("label_b")))))
    per = latest.where(F.size("ids") > 1).select(F.explode(pairs).alias("p"))
    return per.groupBy(F.col("p.label_a").alias("label_a"), F.col("p.label_b").alias("label_b")).agg(
        F.count(F.lit(1)).alias("prs"))


def top_labels_per_repo(prs: DataFrame, k: int = 3) -> DataFrame:
    """The k most used labels per repository by current PR count, ties by label id."""
    per = _latest_pr_facts(prs, "repo", "label_ids").select("repo", F.explode("label_ids").alias("label_id"))
    counts = per.groupBy("repo", "label_id").agg(F.count(F.lit(1)).alias("prs"))
    w = Window.partitionBy("repo").orderBy(F.desc("prs"), "label_id")
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("repo", "rank", "label_id", "prs")


def bot_share_by_repo(prs: DataFrame) -> DataFrame:
    """Share of current PRs opened by bots per repo, and bot vs human merge rates."""
    latest = _latest_pr_facts(prs, "repo", "user_type", "state", "merged")
    bot = F.coalesce(F.col("user_type") == "Bot", F.lit(False))
    closed = F.col("state") == "closed"
    merged = F.coalesce(F.col("merged"), F.lit(False))

    def rate(who: Column) -> Column:
        denom = _count_if(who & closed)
        return F.when(denom > 0, _count_if(who & closed & merged) / denom)

    return latest.groupBy("repo").agg(
        F.count(F.lit(1)).alias("prs"),
        _count_if(bot).alias("bot_prs"),
        (_count_if(bot) / F.count(F.lit(1))).alias("bot_share"),
        rate(bot).alias("bot_merge_rate"),
        rate(~bot).alias("human_merge_rate"),
    )


def new_contributors(prs: DataFrame) -> DataFrame:
    """Authors per repo and month whose first PR to the repo was opened that month."""
    rows = prs.select("id", repo_of("url").alias("repo"), F.col("user.login").alias("author"),
                      parse_utc("created_at").alias("ts"), F.col("created_at").alias("text"))
    rows = rows.where(F.col("ts").isNotNull())
    first = rows.groupBy("repo", "author").agg(F.min(F.struct("ts", "id", "text")).alias("f"))
    first = first.select("repo", F.col("f.id").alias("id"),
                         month_start(utc_date_of_text("f.text")).alias("month"))
    merged = latest_facts(prs, latest_merged=F.col("merged"))
    joined = first.join(merged, "id", "left")
    return joined.groupBy("repo", "month").agg(
        F.count(F.lit(1)).alias("new_authors"),
        _count_if(F.col("latest_merged")).alias("first_merged"),
    )


def reviewer_author_pairs(prs: DataFrame) -> DataFrame:
    """Distinct PRs per (requested reviewer, author) pair over every copy."""
    per = prs.select("id", F.col("user.login").alias("author_login"),
                     F.explode(F.col("requested_reviewers.login")).alias("reviewer_login"))
    per = per.where(F.col("author_login").isNotNull() & F.col("reviewer_login").isNotNull()
                    & (F.col("author_login") != F.col("reviewer_login")))
    return per.groupBy("reviewer_login", "author_login").agg(F.countDistinct("id").alias("prs"))


def open_backlog_daily(prs: DataFrame) -> DataFrame:
    """Open PRs per repository and day, from the repo's first PR date to the last update date.

    A PR is open from its creation date up to the day before its closing date
    (unparseable closing dates count as still open). Each PR contributes +1 on
    its creation day and -1 on its closing day;
    a running sum over a per-repo calendar of days gives the backlog, so the
    work is one aggregate of deltas plus a window over days, never a join of
    every PR against every day.
    """
    end_date = prs.agg(F.max(utc_date_of_text("updated_at")).alias("end_date"))
    latest = _latest_pr_facts(prs, "repo", "created_text", "created_ts", "closed_text").where(F.col("created_ts").isNotNull())
    latest = latest.select("repo", utc_date_of_text("created_text").alias("opened"),
                           utc_date_of_text("closed_text").alias("closed"))
    # A PR closed on or before its creation day is never open and contributes nothing.
    ever_open = latest.where(F.col("closed").isNull() | (F.col("closed") > F.col("opened")))
    opens = ever_open.select("repo", F.col("opened").alias("day"), F.lit(1).alias("delta"))
    closes = ever_open.where(F.col("closed").isNotNull()).select(
        "repo", F.col("closed").alias("day"), F.lit(-1).alias("delta"))
    deltas = opens.unionByName(closes).groupBy("repo", "day").agg(F.sum("delta").alias("delta"))
    end = end_date.first()["end_date"]
    starts = latest.groupBy("repo").agg(F.min("opened").alias("lo"))
    spine = starts.where(F.col("lo") <= F.lit(end)).select(
        "repo", F.explode(F.sequence("lo", F.lit(end))).alias("day"))
    days = spine.join(deltas, ["repo", "day"], "left")
    w = Window.partitionBy("repo").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("repo", "day",
                       F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("open_prs"))


def issue_reactions_summary(issues: DataFrame) -> DataFrame:
    """Reactions on current plain issues per repository, with the most reacted issue."""
    latest = latest_facts(
        issues, repo=repo_of("url"), is_pr=F.col("pull_request").isNotNull(),
        total=F.coalesce("reactions.total_count", F.lit(0)), plus=F.col("reactions.`+1`"), minus=F.col("reactions.`-1`"))
    return latest.where("NOT is_pr").groupBy("repo").agg(
        F.count(F.lit(1)).alias("issues"),
        _sum0("total").alias("reactions"),
        _sum0("plus").alias("plus_one"),
        _sum0("minus").alias("minus_one"),
        F.min(F.struct((-F.col("total")).alias("neg"), F.col("id"))).getField("id").alias("top_issue_id"),
    )


def issue_closure_reasons(issues: DataFrame) -> DataFrame:
    """Closed current plain issues per repo and closing month, by state_reason."""
    latest = latest_facts(issues, repo=repo_of("url"), is_pr=F.col("pull_request").isNotNull(),
                          **{c: F.col(c) for c in ("state", "closed_at", "state_reason")})
    latest = latest.where(~F.col("is_pr") & (F.col("state") == "closed") & parse_utc("closed_at").isNotNull())
    reason = F.col("state_reason")
    return latest.groupBy("repo", month_start(utc_date_of_text("closed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("closed"),
        _count_if(reason == "completed").alias("completed"),
        _count_if(reason == "not_planned").alias("not_planned"),
        _count_if(reason.isNull() | ~reason.isin("completed", "not_planned")).alias("other"),
    )


PRS_PER_LABEL_SQL = f"""
WITH l AS {sq.latest_prs()},
per AS (SELECT DISTINCT id, state, merged, UNNEST(list_transform(labels, lambda x: x.id)) AS label_id FROM l),
dl AS (SELECT l.id, l.name FROM (SELECT UNNEST(labels) AS l, {sq.ts('updated_at')} AS t FROM pull_requests)
       WHERE l.id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY t DESC NULLS LAST, l.color DESC NULLS LAST,
         l."default" DESC NULLS LAST, l.description DESC NULLS LAST, l.name DESC NULLS LAST,
         l.node_id DESC NULLS LAST, l.url DESC NULLS LAST) = 1)
SELECT label_id, dl.name, count(*) AS prs, count(*) FILTER (WHERE state = 'open') AS open_prs,
  count(*) FILTER (WHERE merged) AS merged_prs
FROM per LEFT JOIN dl ON dl.id = per.label_id
WHERE label_id IS NOT NULL
GROUP BY label_id, dl.name
"""

MILESTONE_PR_SUMMARY_SQL = f"""
SELECT milestone.id AS milestone_id, count(*) AS prs,
  count(*) FILTER (WHERE state = 'open') AS open_prs,
  count(*) FILTER (WHERE merged) AS merged_prs,
  count(*) FILTER (WHERE state = 'closed' AND NOT coalesce(merged, false)) AS closed_unmerged,
  coalesce(sum(additions), 0) AS additions, coalesce(sum(deletions), 0) AS deletions
FROM {sq.latest_prs()} WHERE milestone.id IS NOT NULL
GROUP BY 1
"""

TIME_TO_MERGE_BY_REPO_SQL = f"""
WITH h AS (
  SELECT {sq.repo('url')} AS repo, {sq.hours(sq.ts('created_at'), sq.ts('merged_at'))} AS hours
  FROM {sq.latest_prs()}
  WHERE merged AND {sq.ts('created_at')} IS NOT NULL AND {sq.ts('merged_at')} IS NOT NULL)
SELECT repo, count(*) AS merged_prs, avg(hours) AS mean_hours,
  list_sort(list(hours))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS p50_hours,
  list_sort(list(hours))[CAST(ceil(0.9 * count(*)) AS BIGINT)] AS p90_hours
FROM h GROUP BY repo
"""

PR_SIZE_DISTRIBUTION_SQL = f"""
SELECT {sq.repo('url')} AS repo,
  CASE WHEN additions IS NULL OR deletions IS NULL THEN 'unknown'
       WHEN additions + deletions < 10 THEN 'XS' WHEN additions + deletions < 100 THEN 'S'
       WHEN additions + deletions < 500 THEN 'M' WHEN additions + deletions < 1000 THEN 'L'
       ELSE 'XL' END AS bucket,
  count(*) AS prs
FROM {sq.latest_prs()} GROUP BY 1, 2
"""

TEAM_REVIEW_LOAD_SQL = f"""
WITH r AS (SELECT id, {sq.repo('url')} AS repo, UNNEST(requested_teams) AS team
           FROM {sq.latest_prs()} WHERE state = 'open')
SELECT team.id AS team_id, min(team.slug) AS slug, count(DISTINCT id) AS open_prs, count(DISTINCT repo) AS repos
FROM r WHERE team.id IS NOT NULL GROUP BY 1
"""

REVIEWER_AUTHOR_PAIRS_SQL = """
WITH r AS (SELECT id, "user".login AS author_login, UNNEST(requested_reviewers).login AS reviewer_login
           FROM pull_requests)
SELECT reviewer_login, author_login, count(DISTINCT id) AS prs
FROM r WHERE author_login IS NOT NULL AND reviewer_login IS NOT NULL AND author_login <> reviewer_login
GROUP BY 1, 2
"""

BOT_SHARE_BY_REPO_SQL = f"""
WITH l AS (SELECT {sq.repo('url')} AS repo, coalesce("user".type = 'Bot', false) AS bot,
                  state = 'closed' AS closed, coalesce(merged, false) AS merged
           FROM {sq.latest_prs()})
SELECT repo, count(*) AS prs, count(*) FILTER (WHERE bot) AS bot_prs,
  count(*) FILTER (WHERE bot) / count(*) AS bot_share,
  CASE WHEN count(*) FILTER (WHERE bot AND closed) > 0 THEN
    count(*) FILTER (WHERE bot AND closed AND merged) / count(*) FILTER (WHERE bot AND closed) END AS bot_merge_rate,
  CASE WHEN count(*) FILTER (WHERE NOT bot AND closed) > 0 THEN
    count(*) FILTER (WHERE NOT bot AND closed AND merged) / count(*) FILTER (WHERE NOT bot AND closed) END AS human_merge_rate
FROM l GROUP BY repo
"""

ISSUE_CLOSURE_REASONS_SQL = f"""
SELECT {sq.repo('url')} AS repo, CAST(date_trunc('month', CAST(substr(closed_at, 1, 10) AS DATE)) AS DATE) AS month,
  count(*) AS closed, count(*) FILTER (WHERE state_reason = 'completed') AS completed,
  count(*) FILTER (WHERE state_reason = 'not_planned') AS not_planned,
  count(*) FILTER (WHERE state_reason IS NULL OR state_reason NOT IN ('completed', 'not_planned')) AS other
FROM {sq.latest_issues()}
WHERE pull_request IS NULL AND state = 'closed' AND {sq.ts('closed_at')} IS NOT NULL
GROUP BY 1, 2
"""


def repo_health_scorecard(prs: DataFrame, issues: DataFrame, idle_days: int = 30) -> DataFrame:
    """One health row per repository: open work, merge speed, issue linking, labelling, staleness.

    The latest PR copies are computed once and written; each part is
    then a per-repo aggregate (a few rows per repository), combined with
    joins on the repository name.
    """
    now = _instant_or_latest(prs, None)
    latest = _latest_pr_facts(prs, *STALE_FACTS, "labelled", "merged", "created_ts", "merged_ts")
    per_pr = latest.groupBy("repo").agg(
        _count_if(F.col("state") == "open").alias("open_prs"),
        (_count_if(~F.col("labelled")) / F.count(F.lit(1))).alias("unlabelled_share"),
    )
    merged = latest.where(F.col("merged") & F.col("created_ts").isNotNull() & F.col("merged_ts").isNotNull())
    hours = merged.select("repo", hours_between("created_ts", "merged_ts").alias("hours"))
    per_pr = per_pr.join(medians(hours, "repo", "hours", "median_hours_to_merge"), "repo", "left")
    plain = latest_facts(issues, repo=repo_of("url"), open=F.col("pull_request").isNull() & (F.col("state") == "open"))
    open_issues = plain.where("open").groupBy("repo").agg(F.count(F.lit(1)).alias("open_issues"))
    stale = _stale(latest, now, idle_days).groupBy("repo").agg(F.count(F.lit(1)).alias("stale_open"))
    coverage = pr_issue_link_coverage(prs, issues).select("repo", F.col("share").alias("link_share"))
    out = coverage.join(per_pr, "repo", "left").join(open_issues, "repo", "left").join(stale, "repo", "left")
    return out.select(
        "repo", F.coalesce("open_prs", F.lit(0)).cast("bigint").alias("open_prs"),
        F.coalesce("open_issues", F.lit(0)).cast("bigint").alias("open_issues"),
        "median_hours_to_merge", "link_share", "unlabelled_share",
        F.coalesce("stale_open", F.lit(0)).cast("bigint").alias("stale_open"))
