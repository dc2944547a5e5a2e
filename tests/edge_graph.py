"""A small hand-made route network with every awkward case.

Made up for the tests: eleven airports (one without routes, one with only a
self-loop), six airlines, and twenty routes with parallel legs, an exact
duplicate, cycles, self-loops, a null airline, a null endpoint and a code
(ZZZ) missing from the airport list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AIRPORT_COUNTRIES = {
    "SEA": "United States", "DEN": "United States", "PDX": "United States",
    "SFO": "United States", "ORD": "United States",
    "YVR": "Canada", "YYZ": "Canada",
    "LHR": "United Kingdom", "MAN": "United Kingdom",
    "NAN": "Fiji",
    "XXX": None,
}

AIRLINES = [
    ("AS", "Alder Air", "United States", "Y"),
    ("UA", "Upland Air", "United States", "Y"),
    ("DF", "Defunct Air", "United States", "N"),
    ("LC", "Lower Air", "United States", "y"),
    ("AC", "Aurora Air", "Canada", "Y"),
    ("BA", "Bramble Air", None, "Y"),
]

ROUTES = [
    ("SEA", "DEN", "AS"), ("SEA", "DEN", "UA"), ("SEA", "PDX", "AS"), ("SEA", "PDX", "AS"),
    ("PDX", "SEA", "AS"), ("PDX", "PDX", "AS"), ("PDX", "SFO", "AS"), ("SFO", "DEN", "AS"),
    ("SFO", "ORD", None), ("DEN", "ORD", "UA"), ("ORD", "DEN", "UA"), ("ORD", "LHR", "UA"),
    ("SEA", "YVR", "AC"), ("YVR", "YYZ", "AC"), ("YYZ", "LHR", "AC"), ("LHR", "MAN", "BA"),
    ("SEA", "ZZZ", "AS"), ("ZZZ", "MAN", "AS"), ("XXX", "XXX", "BA"), ("SEA", None, "AS"),
]


def airports(spark: SparkSession) -> DataFrame:
    rows = [(code, f"{code} Airport", country) for code, country in AIRPORT_COUNTRIES.items()]
    return spark.createDataFrame(rows, "id string, name string, country string")


def airlines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        AIRLINES, "airline string, name string, country string, active string"
    )


def routes(spark: SparkSession) -> DataFrame:
    rows = [(s, d, a, i) for i, (s, d, a) in enumerate(ROUTES, start=1)]
    return spark.createDataFrame(rows, "src string, dst string, airline string, filing_id bigint")
