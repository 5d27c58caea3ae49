"""Region-by-year panel: assembly, column labels and output.

The panel joins the region list, the region categories, the homelessness rates and
ten region indicators. The indicators all have one row per ``(coc_number, year)``,
so instead of ten full outer joins in a row (ten shuffles) they are stacked with
``unionByName`` and merged by one ``groupBy``: each column comes from exactly one
indicator, so ``max`` picks its only value. The result equals the chain of full
outer joins on merged keys. The region list and the rates may repeat keys, so they
keep real full outer joins, which multiply repeated keys as a join must.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The 41 panel columns in order, with a human-readable label for each.
PANEL_LABELS: dict[str, str] = {
    "coc_number": "Region code",
    "coc_name": "Region name",
    "year": "Year",
    "coc_category": "Region category (urban, suburban or rural)",
    "overall_homeless": "People experiencing homelessness on the count night",
    "homeless_rate_total_pop": "Homeless count as a share of total population",
    "homeless_rate_in_poverty": "Homeless count as a share of population in poverty",
    "homeless_per_1000_total_pop": "Homeless people per 1,000 residents",
    "homeless_per_1000_in_poverty": "Homeless people per 1,000 residents in poverty",
    "coc_pop": "Total population",
    "coc_poverty_pop": "Population below the poverty line",
    "coc_poverty_rate": "Share of population below the poverty line",
    "avg_renter_share": "Share of households that rent",
    "avg_fmr0": "Fair market rent, studio",
    "avg_fmr1": "Fair market rent, one bedroom",
    "avg_fmr2": "Fair market rent, two bedrooms",
    "avg_fmr3": "Fair market rent, three bedrooms",
    "avg_fmr4": "Fair market rent, four bedrooms",
    "pct_coc_na_fmr": "Share of population without a fair market rent",
    "coc_rent_zillow": "Rent index",
    "coc_share_na_rent_zillow": "Share of population without a rent index",
    "share_rent_over_30_pct_inc": "Share of renters paying over 30% of income",
    "share_rent_over_50_pct_inc": "Share of renters paying over 50% of income",
    "median_rent_burden": "Median rent as a share of income",
    "gross_vacancy_rate": "Gross vacancy rate",
    "rental_vacancy_rate": "Rental vacancy rate",
    "coc_unemployment_rate": "Unemployment rate (January)",
    "share_na_coc_unemployment_rate": "Share of population without an unemployment rate",
    "shr_hh_with_snap": "Share of households receiving SNAP",
    "shr_hh_with_pub_assist": "Share of households receiving cash public assistance",
    "shr_hh_with_snap_or_pub_assist": "Share of households receiving SNAP or cash assistance",
    "shr_hh_with_ssi": "Share of households receiving SSI",
    "shr_with_medicaid": "Share of adults aged 19-64 on Medicaid",
    "missing_evictions_rate": "Share of renter households without eviction data",
    "eviction_filings": "Eviction filings",
    "evictions": "Evictions",
    "eviction_filing_rate": "Eviction filings per renter household with data",
    "eviction_rate": "Evictions per renter household with data",
    "household_income": "Median household income",
    "family_income": "Median family income",
    "individual_earnings": "Median individual earnings",
}
PANEL_COLUMNS = tuple(PANEL_LABELS)
ID_COLUMNS = ("coc_number", "coc_name", "coc_category", "year")
MEASURE_COLUMNS = tuple(c for c in PANEL_COLUMNS if c not in ID_COLUMNS)
PANEL_TYPES = {c: "string" for c in ("coc_number", "coc_name", "coc_category")}
PANEL_TYPES["year"] = "int"


def label_columns(panel: DataFrame, labels: dict[str, str] = PANEL_LABELS) -> DataFrame:
    """Attach a ``label`` to each column's metadata; apply last, as joins drop it."""
    return panel.select(*[F.col(c).alias(c, metadata={"label": labels[c]}) if c in labels
                          else F.col(c) for c in panel.columns])


def combined_panel(region_list: DataFrame, categories: DataFrame, rates: DataFrame,
                   indicators: list[DataFrame]) -> DataFrame:
    """The labelled 41-column panel.

    ``region_list`` (code, name, year) is full-joined with ``categories`` on the code
    alone, then with ``rates`` and the merged ``indicators`` on code and year.
    """
    keys = ["coc_number", "year"]
    head = (region_list.select("coc_number", "coc_name", "year")
            .join(categories.select("coc_number", "coc_category"), "coc_number", "full")
            .join(rates, keys, "full"))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), indicators)
    values = [c for c in stacked.columns if c not in keys]
    merged = stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values])
    panel = head.join(merged, keys, "full")
    typed = [F.col(c).cast(PANEL_TYPES.get(c, "double")).alias(c) for c in PANEL_COLUMNS]
    return label_columns(panel.select(*typed))


def write_panel(panel: DataFrame, out_root: str) -> list[tuple[str, str]]:
    """Write the panel as CSV (``NA`` for null) and labelled Parquet; replace old output."""
    out = out_root.rstrip("/")
    csv_path, parquet_path = f"{out}/panel.csv", f"{out}/panel.parquet"
    (panel.write.mode("overwrite").option("header", True).option("nullValue", "NA")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(csv_path))
    panel.write.mode("overwrite").parquet(parquet_path)
    return [("csv", csv_path), ("parquet", parquet_path)]
