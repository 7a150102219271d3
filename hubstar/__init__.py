"""hubstar: a Spark warehouse for code-tracker exports.

Turns nested pull-request and issue exports (and the raw JSON lines they
arrive as) into a star schema -- a PR x label x issue fact table with label
and milestone dimensions -- and a set of analytics, landing, streaming and
data-quality jobs over the same inputs. Everything runs as DataFrame plans so
Catalyst prunes nested columns, pushes filters into the Parquet scan and picks
join strategies by measured size.
"""

__version__ = "0.1.0"
