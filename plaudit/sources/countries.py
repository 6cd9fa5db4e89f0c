"""Default state-to-country lookup table, used when a dataset does not provide its own."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The state and region codes of each country in which the platform lists businesses.
STATES_BY_COUNTRY = {
    "CAN": ("ON", "QC"),
    "DEU": ("BW", "NW", "RP"),
    "UK": ("EDH", "ELN", "FIF", "HAM", "KHL", "MLN", "NTH", "SCB", "XGL"),
    "USA": (
        "AK",
        "AL",
        "AZ",
        "CA",
        "FL",
        "IL",
        "MN",
        "NC",
        "NM",
        "NV",
        "PA",
        "SC",
        "TAM",
        "TX",
        "WI",
    ),
}


def default_country_states(spark: SparkSession) -> DataFrame:
    """Return a (state, country) row for every code in `STATES_BY_COUNTRY`."""
    rows = [
        {"state": state, "country": country}
        for country, states in STATES_BY_COUNTRY.items()
        for state in states
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
