"""Variable catalogue of the panel: label, source, original geography and job.

The catalogue is the lookup table behind a data dictionary and an explorer's
variable pickers. Static facts about each column sit in ``VARIABLE_SOURCES``; the
label comes from the panel's column metadata, and ``n_present`` is counted from
the data in one aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areal.functions.tables import literal_table
from areal.operators.panel import PANEL_LABELS

# Per panel column: data source, geography the source publishes it for, and the
# job of this library that produces it.
VARIABLE_SOURCES: dict[str, tuple[str, str, str]] = {
    "coc_number": ("region boundaries", "region", "region_list"),
    "coc_name": ("region boundaries", "region", "region_list"),
    "year": ("region boundaries", "", "region_list"),
    "coc_category": ("homelessness counts", "region", "region_categories"),
    "overall_homeless": ("homelessness counts", "region", "region_homeless_rates"),
    "homeless_rate_total_pop": ("homelessness counts and survey", "region and tract", "region_homeless_rates"),
    "homeless_rate_in_poverty": ("homelessness counts and survey", "region and tract", "region_homeless_rates"),
    "homeless_per_1000_total_pop": ("homelessness counts and survey", "region and tract", "region_homeless_rates"),
    "homeless_per_1000_in_poverty": ("homelessness counts and survey", "region and tract", "region_homeless_rates"),
    "coc_pop": ("survey", "tract", "region_populations"),
    "coc_poverty_pop": ("survey", "tract", "region_populations"),
    "coc_poverty_rate": ("survey", "tract", "region_populations"),
    "avg_renter_share": ("survey", "county", "region_renter_share"),
    "avg_fmr0": ("fair market rents", "county or county subdivision", "region_fair_rent"),
    "avg_fmr1": ("fair market rents", "county or county subdivision", "region_fair_rent"),
    "avg_fmr2": ("fair market rents", "county or county subdivision", "region_fair_rent"),
    "avg_fmr3": ("fair market rents", "county or county subdivision", "region_fair_rent"),
    "avg_fmr4": ("fair market rents", "county or county subdivision", "region_fair_rent"),
    "pct_coc_na_fmr": ("fair market rents", "county or county subdivision", "region_fair_rent"),
    "coc_rent_zillow": ("rent index", "ZIP code", "region_rent_index"),
    "coc_share_na_rent_zillow": ("rent index", "ZIP code", "region_rent_index"),
    "share_rent_over_30_pct_inc": ("survey", "tract", "region_rent_burden"),
    "share_rent_over_50_pct_inc": ("survey", "tract", "region_rent_burden"),
    "median_rent_burden": ("survey", "tract", "region_rent_burden"),
    "gross_vacancy_rate": ("survey", "tract", "region_vacancy"),
    "rental_vacancy_rate": ("survey", "tract", "region_vacancy"),
    "coc_unemployment_rate": ("labour statistics", "county", "region_unemployment"),
    "share_na_coc_unemployment_rate": ("labour statistics", "county", "region_unemployment"),
    "shr_hh_with_snap": ("survey", "tract", "region_program_use"),
    "shr_hh_with_pub_assist": ("survey", "tract", "region_program_use"),
    "shr_hh_with_snap_or_pub_assist": ("survey", "tract", "region_program_use"),
    "shr_hh_with_ssi": ("survey", "tract", "region_program_use"),
    "shr_with_medicaid": ("survey", "tract", "region_program_use"),
    "missing_evictions_rate": ("eviction file", "county", "region_evictions"),
    "eviction_filings": ("eviction file", "county", "region_evictions"),
    "evictions": ("eviction file", "county", "region_evictions"),
    "eviction_filing_rate": ("eviction file", "county", "region_evictions"),
    "eviction_rate": ("eviction file", "county", "region_evictions"),
    "household_income": ("survey", "county", "region_income"),
    "family_income": ("survey", "county", "region_income"),
    "individual_earnings": ("survey", "county", "region_income"),
}
CATALOG_SCHEMA = ("variable string, position int, label string, source string, "
                  "original_geography string, job string")


def variable_catalog(panel: DataFrame, excluded: Iterable[str] = ()) -> DataFrame:
    """One row per panel column not in ``excluded``, with its count of present values."""
    skip = set(excluded)
    columns = [c for c in panel.columns if c not in skip]
    rows = []
    for pos, field in enumerate(panel.schema.fields):
        if field.name in skip:
            continue
        label = (field.metadata or {}).get("label") or PANEL_LABELS.get(field.name, field.name)
        source, geography, job = VARIABLE_SOURCES.get(field.name, (None, None, None))
        rows.append((field.name, pos + 1, label, source, geography, job))
    facts = literal_table(panel.sparkSession, rows, CATALOG_SCHEMA)
    present = panel.agg(*[F.count(c).alias(c) for c in columns])
    counts = present.unpivot([], columns, "variable", "n_present")
    # The fact table has one row per column, so broadcasting it is always safe.
    return (counts.join(F.broadcast(facts), "variable")
            .select("variable", "position", "label", "source", "original_geography", "job",
                    F.col("n_present").cast("long").alias("n_present")))
