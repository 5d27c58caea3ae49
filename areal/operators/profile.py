"""Profiles of the panel: summary statistics, overview, correlations, histograms.

These are the tables behind a data report and a data explorer. All work on any
panel-shaped DataFrame; wide per-column work is reshaped to long form first
(``unpivot`` or an exploded array of column pairs) so that one ``groupBy`` with
partial aggregation replaces hundreds of separate aggregate expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from areal.functions.tables import literal_table
from areal.operators.panel import PANEL_LABELS

SUMMARY_PERCENTILES = {"median": 0.5, "p10": 0.1, "p25": 0.25, "p75": 0.75,
                       "p90": 0.9, "p99": 0.99}
ID_COLUMNS = ("coc_number", "coc_name", "coc_category", "year")
# Correlations leave out the filing rate and the two plain homeless rates.
CORRELATION_EXCLUDED = ("eviction_filing_rate", "homeless_rate_total_pop",
                        "homeless_rate_in_poverty")
TARGET = "homeless_per_1000_total_pop"
HISTOGRAM_BINS = 30


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def measure_columns(df: DataFrame) -> list[str]:
    """Numeric columns other than the identifiers, in column order."""
    return [c for c in numeric_columns(df) if c not in ID_COLUMNS]


def long_values(df: DataFrame, columns: list[str], ids: list[str] | None = None) -> DataFrame:
    """``(ids..., variable, value)`` with every listed column cast to double."""
    ids = ids or []
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        ids, columns, "variable", "value")


def approx_summary_stats(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per measure: n (nulls included), share missing, exact mean/min/max and
    approximate percentiles (rank error at most ``1/accuracy`` of the values)."""
    long = long_values(panel, measure_columns(panel))
    probs = list(SUMMARY_PERCENTILES.values())
    agg = long.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"), F.count("value").alias("_k"),
        F.avg("value").alias("mean"), F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", probs, accuracy).alias("_q"))
    return agg.select(
        "variable", "n", F.try_divide(F.col("n") - F.col("_k"), F.col("n")).alias("share_missing"),
        "mean", "min", "max",
        *[F.get(F.col("_q"), i).alias(name) for i, name in enumerate(SUMMARY_PERCENTILES)])


def summary_stats(panel: DataFrame) -> DataFrame:
    """Exact summary statistics with interpolated percentiles, formatted as text."""
    long = long_values(panel, measure_columns(panel))
    stats = long.groupBy("variable").agg(
        F.count(F.lit(1)).alias("N"),
        F.try_divide(F.count_if(F.col("value").isNull()), F.count(F.lit(1))).alias("pct_missing"),
        F.avg("value").alias("mean"),
        F.percentile("value", list(SUMMARY_PERCENTILES.values())).alias("_q"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    shown = {"pct_missing": F.col("pct_missing"), "mean": F.col("mean"),
             **{name: F.get(F.col("_q"), i) for i, name in enumerate(SUMMARY_PERCENTILES)},
             "min": F.col("min"), "max": F.col("max")}
    return stats.select("variable", "N", *[format_value(c).alias(name) for name, c in shown.items()])


def format_value(x: F.Column) -> F.Column:
    """Thousands separators; two decimals when ``|x| <= 1``, none otherwise."""
    small = F.format_number(x, 2)
    small = F.when(small == "-0.00", F.lit("0.00")).otherwise(small)
    large = F.format_number(x, 0)
    return F.when(x.isNull(), F.lit(None)).when(F.abs(x) <= 1, small).otherwise(large)


def dataset_overview(panel: DataFrame) -> DataFrame:
    """Shape and completeness of a table as ``(stat, value)`` pairs."""
    cols = panel.columns
    discrete = [f.name for f in panel.schema.fields if isinstance(f.dataType, StringType)]
    continuous = numeric_columns(panel)
    nulls = [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)]
    complete = F.count_if(F.lit(True) if not cols else
                          F.coalesce(*[F.when(F.col(c).isNull(), F.lit(False))
                                       for c in cols], F.lit(True)))
    agg = panel.agg(F.count(F.lit(1)).alias("rows"), complete.alias("complete"), *nulls)
    null_cols = [F.col(f"_null_{i}") for i in range(len(cols))]
    all_missing = sum((F.when(c == F.col("rows"), 1).otherwise(0) for c in null_cols), F.lit(0))
    total_missing = sum(null_cols, F.lit(0))
    stats = agg.select(
        F.col("rows").cast("long").alias("Rows"),
        F.lit(len(cols)).cast("long").alias("Columns"),
        F.lit(len(discrete)).cast("long").alias("Discrete columns"),
        F.lit(len(continuous)).cast("long").alias("Continuous columns"),
        all_missing.cast("long").alias("All missing columns"),
        total_missing.cast("long").alias("Total missing values"),
        F.col("complete").cast("long").alias("Complete rows"),
        (F.col("rows") * len(cols)).cast("long").alias("Total observations"))
    return stats.unpivot([], stats.columns, "stat", "value")


def correlation_columns(panel: DataFrame) -> list[str]:
    """Numeric panel columns in order, year included, less the excluded rates."""
    return [c for c in numeric_columns(panel) if c not in CORRELATION_EXCLUDED]


def _correlation(x: str, y: str) -> F.Column:
    """Pearson correlation over complete rows; null without variance on both sides."""
    sxx, syy = F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.when((sxx > 0) & (syy > 0), F.try_divide(F.regr_sxy(y, x), F.sqrt(sxx * syy)))


def correlation_matrix(panel: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pairwise-complete Pearson correlations over every ordered pair of columns.

    Each row is exploded into its column pairs, and one ``groupBy`` computes the
    centred co-moments of every pair with the numerically stable built-in
    ``regr_sxy``/``regr_sxx``/``regr_syy``. ``r`` is null on the diagonal, with fewer
    than two complete rows or with zero variance.
    """
    columns = columns or correlation_columns(panel)
    spark = panel.sparkSession
    if len(columns) < 2:
        return literal_table(spark, [(c, c, None) for c in columns], "x string, y string, r double")
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c).alias("name"),
                               F.col(c).cast("double").alias("v"))
                      for i, c in enumerate(columns)])
    exploded = (panel.select(cells.alias("cells"))
                .select("cells", F.explode("cells").alias("a"))
                .select("a", F.explode(F.filter("cells", lambda e: e["i"] > F.col("a")["i"]))
                        .alias("b"))
                .select(F.col("a.name").alias("x"), F.col("b.name").alias("y"),
                        F.col("a.v").alias("xv"), F.col("b.v").alias("yv")))
    upper = exploded.groupBy("x", "y").agg(_correlation("xv", "yv").alias("r"))
    lower = upper.select(F.col("y").alias("x"), F.col("x").alias("y"), "r")
    diagonal = literal_table(spark, [(c, c, None) for c in columns],
                             "x string, y string, r double")
    return upper.unionByName(lower).unionByName(diagonal)


def label_table(panel: DataFrame) -> DataFrame:
    """``(term, label)`` from the panel's column metadata, falling back to the name."""
    rows = [(f.name, (f.metadata or {}).get("label") or PANEL_LABELS.get(f.name, f.name))
            for f in panel.schema.fields]
    return literal_table(panel.sparkSession, rows, "term string, label string")


def target_correlations(panel: DataFrame, target: str = TARGET) -> DataFrame:
    """Correlation of every measure with the target, signed, rounded and labelled."""
    terms = [c for c in correlation_columns(panel) if "homeless" not in c]
    pairs = long_values(panel.withColumn("_target", F.col(target).cast("double")), terms, ["_target"])
    rows = pairs.groupBy(F.col("variable").alias("term")).agg(_correlation("_target", "value").alias("r"))
    return (rows.join(F.broadcast(label_table(panel)), "term", "left")
            .select("term", "r", (F.col("r") >= 0).alias("positive"),
                    F.bround("r", 2).alias("r_rounded"), "label"))


def correlation_pairs(panel: DataFrame) -> DataFrame:
    """One triangle of the correlation matrix without nulls."""
    columns = correlation_columns(panel)
    order = literal_table(panel.sparkSession, list(enumerate(columns)), "pos int, name string")
    matrix = correlation_matrix(panel, columns)
    return (matrix.join(F.broadcast(order.withColumnsRenamed({"pos": "xi", "name": "x"})), "x")
            .join(F.broadcast(order.withColumnsRenamed({"pos": "yi", "name": "y"})), "y")
            .filter((F.col("xi") < F.col("yi")) & F.col("r").isNotNull())
            .select("x", "y", "r"))


def target_pairs(panel: DataFrame, target: str = TARGET) -> DataFrame:
    """Each measure beside the target per region and year, in long form."""
    skip = set(ID_COLUMNS) | {"homeless_rate_total_pop", "homeless_rate_in_poverty", target}
    columns = [c for c in panel.columns if c not in skip]
    ids = ["coc_number", "coc_name", "year", target]
    return long_values(panel, columns, ids).select(
        "coc_number", "coc_name", "year", F.col(target).cast("double").alias(target),
        "variable", "value")


def histograms(panel: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Bin counts for each numeric column but year, each on its own range.

    Width ``w = (max - min) / (bins - 1)``; bin ``k`` holds ``(k - 0.5)w < x <= (k + 0.5)w``
    and is centred on ``k * w``. Empty bins between the lowest and highest are kept.
    """
    columns = [c for c in numeric_columns(panel) if c != "year"]
    long = long_values(panel, columns).filter(F.col("value").isNotNull())
    ranges = (long.groupBy("variable")
              .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
              .withColumn("w", (F.col("hi") - F.col("lo")) / (bins - 1)))

    def bin_of(x: F.Column) -> F.Column:
        return F.when(F.col("w") > 0, F.ceil(x / F.col("w") - 0.5)).otherwise(F.lit(0)).cast("long")

    # One row per column: small enough to broadcast whatever the row count.
    counts = (long.join(F.broadcast(ranges), "variable")
              .groupBy("variable", bin_of(F.col("value")).alias("k")).count())
    all_bins = ranges.select("variable", "w", "lo", F.explode(
        F.sequence(bin_of(F.col("lo")), bin_of(F.col("hi")))).alias("k"))
    return (all_bins.join(counts, ["variable", "k"], "left")
            .select("variable",
                    F.when(F.col("w") > 0, F.col("k") * F.col("w")).otherwise(F.col("lo"))
                    .alias("bin_center"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def category_frequencies(panel: DataFrame, columns: tuple[str, ...] = ("coc_category", "year")
                         ) -> DataFrame:
    """Count and whole-number percentage of each value (null included) per column."""
    long = panel.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "variable", "value")
    counts = long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("variable"))
    return counts.select("variable", "value", "n",
                         F.bround(100 * F.col("n") / total, 0).cast("int").alias("percent"))


def variable_pair(panel: DataFrame, x: str = "avg_fmr2", y: str = TARGET) -> DataFrame:
    """Two chosen measures per region and year with a labelled, formatted caption."""
    labels = {f.name: (f.metadata or {}).get("label") or PANEL_LABELS.get(f.name, f.name)
              for f in panel.schema.fields}
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    caption = F.concat(
        F.coalesce(F.col("coc_name"), F.col("coc_number"), F.lit("NA")), F.lit(" ("),
        F.coalesce(F.col("year").cast("string"), F.lit("NA")), F.lit("): "),
        F.lit(labels.get(x, x)), F.lit(" = "), F.coalesce(format_value(xv), F.lit("NA")),
        F.lit("; "), F.lit(labels.get(y, y)), F.lit(" = "),
        F.coalesce(format_value(yv), F.lit("NA")))
    return panel.select("coc_number", "coc_name", "year", xv.alias("x_value"),
                        yv.alias("y_value"), caption.alias("caption"))
