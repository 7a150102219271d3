"""Landing raw JSON lines: parsing, quarantine, schema drift, reconciliation, upserts.

A raw line is one ``raw_exports`` row. Its payload lands as records when it is
a JSON object (one record) or a non-empty JSON array of objects (one record
per element, ``element`` 1-based), each record typed with the entity's
declared schema (absent fields null, unknown fields ignored). Otherwise the
whole line is quarantined with the first reason that applies:

* ``null``       -- payload is null
* ``empty``      -- empty or only white space
* ``malformed``  -- not valid JSON (including truncated text)
* ``not_record`` -- valid JSON but neither an object nor a non-empty array of objects
* ``bad_type``   -- a schema field holds a value of the wrong kind (text where a number or
  boolean is wanted, a fraction or a >64-bit value for an integer, a scalar for an object
  or array); any JSON value is accepted for a text field

Everything is row-local JVM work: ``try_parse_json`` decides validity and
shape, and ``from_json`` in PERMISSIVE mode with a corrupt-record column types
each element and flags type errors at any depth. No shuffle is needed to land.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubstar import schemas
from hubstar.functions.timestamps import hours_between, parse_utc, utc_date_of_timestamp
from hubstar.operators.latest import latest_rows
from hubstar.operators.partitioning import spread
from hubstar.session import materialize, settled, working_tables

ENTITIES = ("pull_request", "issue")
CORRUPT = "_corrupt_record"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, **_STRICT}
PROVENANCE = ["file_path", "line_no", "element", "received_at"]


def _schema_with_corrupt(entity: str) -> T.StructType:
    base = schemas.entity_schema(entity)
    return T.StructType(base.fields + [T.StructField(CORRUPT, T.StringType(), True)])


def _typed(elements: Column, entity: str) -> Column:
    schema = _schema_with_corrupt(entity)
    return F.transform(elements, lambda x: F.from_json(x, schema, _JSON_OPTIONS))


def is_valid_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value.

    In brackets, a single value parses to a one-element array, while trailing
    text or a second value fails or yields more elements; only a bracket after
    the value would pass, as the end of the array. Inside an object that
    bracket fails, so both forms together accept single values alone.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    named = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", _STRICT)
    return listed.isNotNull() & (F.size(listed) == 1) & named.isNotNull()


def classify(raw: DataFrame) -> DataFrame:
    """Raw lines with ``reason`` (null when landable) and typed ``pr_records`` / ``issue_records``.

    The shape comes from the first non-blank character, and the typed parse
    runs per record with a corrupt-record column. Arrays, the rare case, are
    checked element by element: only an object parses as a map. An object that
    repeats a key is a record in either shape.
    """
    p = F.col("payload")
    first = F.regexp_extract(p, r"^\s*(\S)", 1)
    c = raw.select(*raw.columns, is_valid_json(p).alias("_valid"), first.alias("_first"))
    is_object = F.col("_valid") & (F.col("_first") == "{")
    is_array = F.col("_valid") & (F.col("_first") == "[")
    items = F.from_json(p, "array<map<string,string>>", _STRICT)
    array_of_objects = (F.size(items) > 0) & F.forall(items, lambda x: x.isNotNull())
    record_shape = is_object | (is_array & F.coalesce(array_of_objects, F.lit(False)))
    c = c.withColumn("_shape", record_shape)
    elements = F.when(is_object, F.array(p)).when(is_array, F.from_json(p, "array<string>", _STRICT))
    entity = F.col("entity")
    c = c.withColumn("_elements", F.when(F.col("_shape"), elements))
    c = c.withColumn("pr_records", F.when(entity == "pull_request", _typed(F.col("_elements"), "pull_request")))
    c = c.withColumn("issue_records", F.when(entity == "issue", _typed(F.col("_elements"), "issue")))
    bad = (F.exists("pr_records", lambda r: r[CORRUPT].isNotNull())
           | F.exists("issue_records", lambda r: r[CORRUPT].isNotNull()))
    reason = (F.when(p.isNull(), "null")
              .when(p.rlike(r"^\s*$"), "empty")
              .when(~F.col("_valid"), "malformed")
              .when(~F.col("_shape"), "not_record")
              .when(~entity.isin(*ENTITIES), "unknown_entity")
              .when(F.coalesce(bad, F.lit(False)), "bad_type"))
    return c.withColumn("reason", reason).drop("_valid", "_first", "_shape", "_elements")


def _after_parse(df: DataFrame, keep: Column, cols: list) -> DataFrame:
    """Rows of ``df`` where ``keep`` holds, decided after the parse has run once.

    A plain filter on parse results would be pushed below the projection that
    parses, repeating every JSON parse inside the filter condition. A
    condition on a generator's output cannot move below the generator, so
    each payload is parsed exactly once.
    """
    g = df.select(*cols, F.explode_outer(F.when(keep, F.array(F.lit(True)))).alias("_keep"))
    return g.where(F.col("_keep")).drop("_keep")


def landed_records(classified: DataFrame, entity: str) -> DataFrame:
    """One typed row per landed record of ``entity``: provenance columns then all schema fields."""
    col = "pr_records" if entity == "pull_request" else "issue_records"
    ok = F.col("reason").isNull() & (F.col("entity") == entity)
    rows = classified.select("file_path", "line_no", "received_at",
                             F.posexplode_outer(F.when(ok, F.col(col))).alias("pos", "r"))
    rows = rows.where(F.col("pos").isNotNull())
    names = [f.name for f in schemas.entity_schema(entity).fields]
    return rows.select("file_path", "line_no", (F.col("pos") + 1).cast("int").alias("element"),
                       "received_at", *[F.col(f"r.`{n}`").alias(n) for n in names])


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Every raw line that cannot be landed, with its reason; repeats kept."""
    cols = ["file_path", "line_no", "entity", "received_at", "reason", "payload"]
    return _after_parse(classified, F.col("reason").isNotNull(), cols)


def landing_counts(classified: DataFrame) -> DataFrame:
    """(entity, outcome, n): records landed and lines quarantined per entity. Of the records only the ids are read."""
    landed = F.coalesce(F.size("pr_records.id"), F.lit(0)) + F.coalesce(F.size("issue_records.id"), F.lit(0))
    rows = classified.select(
        "entity",
        F.when(F.col("reason").isNull(), "landed").otherwise("quarantined").alias("outcome"),
        F.when(F.col("reason").isNull(), landed).otherwise(F.lit(1)).alias("n"))
    return rows.groupBy("entity", "outcome").agg(F.sum("n").cast("bigint").alias("n")).where(
        F.col("n") > 0)


def parsed_pull_requests(landed: DataFrame) -> DataFrame:
    """Landed PR records shaped for review: provenance, key fields, label ids, milestone key."""
    return landed.select(
        *PROVENANCE, "id", "url", "number", "state", "title", "created_at", "updated_at",
        "closed_at", "merged_at", "merged", F.col("labels.id").alias("label_ids"),
        F.col("milestone.id").alias("milestone_id"))


def parsed_issues(landed: DataFrame) -> DataFrame:
    """Landed issue records shaped for review."""
    return landed.select(
        *PROVENANCE, "id", "url", "number", "title", "state", "state_reason", "created_at",
        "updated_at", "closed_at", F.col("pull_request.url").alias("pull_request_url"),
        F.col("labels.id").alias("label_ids"), F.col("milestone.id").alias("milestone_id"))


def land_raw_exports(raw: DataFrame, out_root: str) -> DataFrame:
    """Write landed records per entity and quarantined lines as Parquet; return landing counts.

    Outputs: ``<out_root>/pull_requests``, ``<out_root>/issues`` (provenance
    plus every schema field) and ``<out_root>/quarantine``. The parsed lines
    are written once to shared storage and split from there, so each payload
    is parsed once and a lost executor costs no second parse of the log.
    """
    with working_tables(raw.sparkSession):
        parsed = materialize(classify(spread(raw)), "parsed-lines")
        landed_records(parsed, "pull_request").write.mode("overwrite").parquet(f"{out_root}/pull_requests")
        landed_records(parsed, "issue").write.mode("overwrite").parquet(f"{out_root}/issues")
        quarantined_lines(parsed).write.mode("overwrite").parquet(f"{out_root}/quarantine")
        return settled(landing_counts(parsed), "landing-counts")


def read_landed(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The tables written by ``land_raw_exports``."""
    return {name: spark.read.parquet(f"{out_root}/{name}")
            for name in ("pull_requests", "issues", "quarantine")}


# Schema drift.

def _kind_of(value: Column) -> Column:
    s = F.schema_of_variant(value)
    return (F.when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "int")
            .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "number")
            .when(s == "BOOLEAN", "boolean").when(s == "STRING", "string")
            .when(s.startswith("OBJECT"), "struct").when(s.startswith("ARRAY"), "array")
            .when(s == "VOID", "null").otherwise("string"))


def _children(path: Column, value: Column) -> Column:
    """(path, value) of each field of an object or element of an array."""
    fields = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    items = F.try_variant_get(value, "$", "array<variant>")
    at = lambda place, x: F.struct(place.alias("path"), x.alias("value"))
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), F.transform(fields, lambda e: at(
        F.when(path == "", e["key"]).otherwise(F.concat_ws(".", path, e["key"])), e["value"]))).otherwise(
        F.transform(items, lambda x: at(F.concat(path, F.lit("[]")), x)))


def _parsed_objects(raw: DataFrame) -> DataFrame:
    """(entity, path, value) of every object in valid payloads, with an empty path. Of a repeated key the last value counts."""
    spark, setting = raw.sparkSession, "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        value = F.when(is_valid_json(F.col("payload")), F.try_parse_json("payload"))
        docs = raw.select("entity", F.explode_outer(F.array(value)).alias("v")).where(F.col("v").isNotNull())
        listed = F.when(F.schema_of_variant("v").startswith("ARRAY"), F.try_variant_get("v", "$", "array<variant>"))
        values = docs.select("entity", F.lit("").alias("path"), F.explode(F.coalesce(listed, F.array("v"))).alias("value"))
        return materialize(values.where(F.schema_of_variant("value").startswith("OBJECT")), "parsed-objects")
    finally:
        spark.conf.set(setting, before)


def infer_export_schema(raw: DataFrame) -> DataFrame:
    """Observed JSON type per entity and field path, next to the declared type.

    Walks every object found in valid payloads level by level: object fields
    extend the path with '.name', array elements with '[]'. Each level is one
    distributed explode; the loop ends when a level has no nested values left,
    so the number of rounds is the nesting depth of the data. Each level is
    written before the next one reads it; only objects and arrays keep their
    values there, as parsed, so a number's kind is the one it was sent with.
    """
    spark = raw.sparkSession
    with working_tables(spark):
        nested, levels = _parsed_objects(raw), []
        while not nested.isEmpty():
            found = nested.select("entity", F.explode(_children(F.col("path"), F.col("value"))).alias("child"))
            kind = _kind_of(F.col("child.value"))
            level = materialize(found.select("entity", "child.path", kind.alias("kind"), F.when(
                kind.isin("struct", "array"), F.col("child.value")).alias("value")), "schema-level")
            levels.append(level.select("entity", "path", "kind"))
            nested = level.where(F.col("kind").isin("struct", "array")).drop("kind")
        nothing = spark.createDataFrame([], "entity string, path string, kind string")
        return settled(_path_types(reduce(DataFrame.union, levels, nothing)), "observed-schema")


def _path_types(values: DataFrame) -> DataFrame:
    """The observed and declared type of each (entity, path), from the kinds of its values."""
    spark = values.sparkSession
    kinds = ("int", "number", "boolean", "string", "struct", "array")
    counts = values.groupBy("entity", "path").agg(*[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in kinds])
    non_null = sum((F.col(k) for k in kinds), F.lit(0))
    present = [F.when(F.col(k) > 0, 1).otherwise(0) for k in kinds]
    n_kinds = sum(present[1:], present[0])
    inferred = (F.when(non_null == 0, "string")
                .when((F.col("int") > 0) & (n_kinds == 1), "bigint")
                .when((F.col("number") > 0) & (F.col("int") + F.col("number") == non_null), "double")
                .when(n_kinds > 1, "string")
                .when(F.col("boolean") > 0, "boolean").when(F.col("string") > 0, "string")
                .when(F.col("struct") > 0, "struct").otherwise("array"))
    declared_rows = [(e, path, t) for e in ENTITIES
                     for path, t in schemas.field_paths(schemas.entity_schema(e))]
    declared = spark.createDataFrame(declared_rows, "entity string, path string, declared_type string")
    out = counts.select("entity", "path", inferred.alias("inferred_type"),
                        non_null.cast("bigint").alias("non_null"))
    return out.join(declared, ["entity", "path"], "left").select(
        "entity", "path", "inferred_type", "declared_type", "non_null")


# Delivery checks.

def export_file_reconciliation(raw: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per file: manifests, claimed lines, lines received, distinct lines and a status."""
    got = raw.groupBy("file_path").agg(
        F.min("entity").alias("raw_entity"), F.count(F.lit(1)).alias("lines_received"),
        F.countDistinct("line_no").alias("distinct_lines"))
    man = manifests.groupBy("file_path").agg(
        F.min("entity").alias("man_entity"), F.count(F.lit(1)).alias("manifests"),
        F.max("record_count").alias("claimed"))
    j = got.join(man, "file_path", "full")
    status = (F.when((F.coalesce("manifests", F.lit(0)) > 0) & F.col("lines_received").isNull(), "missing")
              .when(F.coalesce("manifests", F.lit(0)) == 0, "unannounced")
              .when(F.col("distinct_lines") < F.col("claimed"), "short")
              .when(F.col("lines_received") > F.col("distinct_lines"), "repeated")
              .otherwise("ok"))
    return j.select(
        "file_path", F.coalesce("raw_entity", "man_entity").alias("entity"),
        F.coalesce("manifests", F.lit(0)).cast("bigint").alias("manifests"), "claimed",
        F.coalesce("lines_received", F.lit(0)).cast("bigint").alias("lines_received"),
        F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
        status.alias("status"))


def late_arrivals_report(raw: DataFrame) -> DataFrame:
    """Per entity and UTC receipt day: records, late ones (> 24 h after updated_at), unparseable."""
    c = classify(spread(raw))
    times = F.coalesce(F.col("pr_records.updated_at"), F.col("issue_records.updated_at"))
    recs = c.select("entity", "received_at", F.posexplode_outer(
        F.when(F.col("reason").isNull(), times)).alias("pos", "updated_at"))
    recs = recs.where(F.col("pos").isNotNull())
    ts = parse_utc("updated_at")
    lag = hours_between(ts, F.col("received_at"))
    return recs.groupBy("entity", utc_date_of_timestamp("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(lag > 24, 1)).alias("late"),
        F.count(F.when(ts.isNull(), 1)).alias("unparseable"),
        F.max(lag).alias("max_lag_hours"))


# Upserts.

def export_candidates(exported: DataFrame, entity: str) -> DataFrame:
    """Nested export rows as upsert candidates (no receipt provenance)."""
    names = [f.name for f in schemas.entity_schema(entity).fields]
    return exported.select(F.lit("export").alias("source"), F.lit(None).cast("timestamp").alias("received_at"),
                           F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("int").alias("element"),
                           *[F.col(f"`{n}`") for n in names])


def raw_candidates(landed: DataFrame, entity: str) -> DataFrame:
    """Landed raw records as upsert candidates."""
    names = [f.name for f in schemas.entity_schema(entity).fields]
    return landed.select(F.lit("raw").alias("source"), "received_at", "line_no", "element",
                         *[F.col(f"`{n}`") for n in names])


def upsert_candidates(exported: DataFrame, landed: DataFrame, entity: str) -> DataFrame:
    """Nested export rows and landed raw records in one frame with the upsert ordering columns."""
    return export_candidates(exported, entity).unionByName(raw_candidates(landed, entity))


def current_rows(candidates: DataFrame, entity: str) -> DataFrame:
    """The winning candidate per id, null ids left out: later updated_at, then raw over export, then later
    received_at, line_no, element, then the greater row in table order."""
    names = [f.name for f in schemas.entity_schema(entity).fields]
    order = [parse_utc("updated_at"), (F.col("source") == "raw")]
    ties = ["received_at", "line_no", "element", *names]
    return latest_rows(candidates.where(F.col("id").isNotNull()), "id", order, tie_columns=ties)


def current_pull_request_view(current: DataFrame) -> DataFrame:
    return current.select("id", "number", "url", "state", "updated_at", "closed_at", "merged",
                          F.col("labels.id").alias("label_ids"),
                          F.col("milestone.id").alias("milestone_id"), "source")


def current_issue_view(current: DataFrame) -> DataFrame:
    return current.select("id", "number", "url", "state", "state_reason", "updated_at", "closed_at",
                          F.col("pull_request.url").alias("pull_request_url"),
                          F.col("labels.id").alias("label_ids"),
                          F.col("milestone.id").alias("milestone_id"), "source")


EXPORT_FILE_RECONCILIATION_SQL = """
WITH g AS (SELECT file_path, min(entity) AS e, count(*) AS lines_received, count(DISTINCT line_no) AS distinct_lines
           FROM raw_exports GROUP BY 1),
m AS (SELECT file_path, min(entity) AS e, count(*) AS manifests, max(record_count) AS claimed
      FROM export_manifests GROUP BY 1)
SELECT coalesce(g.file_path, m.file_path) AS file_path, coalesce(g.e, m.e) AS entity,
  coalesce(m.manifests, 0) AS manifests, m.claimed,
  coalesce(g.lines_received, 0) AS lines_received, coalesce(g.distinct_lines, 0) AS distinct_lines,
  CASE WHEN coalesce(m.manifests, 0) > 0 AND g.file_path IS NULL THEN 'missing'
       WHEN coalesce(m.manifests, 0) = 0 THEN 'unannounced'
       WHEN g.distinct_lines < m.claimed THEN 'short'
       WHEN g.lines_received > g.distinct_lines THEN 'repeated'
       ELSE 'ok' END AS status
FROM g FULL OUTER JOIN m ON g.file_path = m.file_path
"""
