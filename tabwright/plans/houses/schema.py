"""Schemas for the house sales tables, with columns grouped by feature encoding."""

from __future__ import annotations

from tabwright.sources.tables import Table

CONTINUOUS_COLUMNS = (
    "grlivarea",
    "firstflrsf",
    "secondflrsf",
    "totalbsmtsf",
    "openporchsf",
    "enclosedporch",
    "lotarea",
    "lotfrontage",
    "garagearea",
    "poolarea",
    "masvnrarea",
    "garagecars",
)
INTEGER_COLUMNS = (
    "bedroomabvgr",
    "fullbath",
    "fireplaces",
    "kitchenabvgr",
    "mosold",
    "overallcond",
    "overallqual",
    "yearbuilt",
    "yrsold",
    "yearremodadd",
)
NUMERIC_COLUMNS = CONTINUOUS_COLUMNS + INTEGER_COLUMNS
GRADE_COLUMNS = ("exterqual", "heatingqc", "garagequal", "bsmtcond", "kitchenqual")
CATEGORICAL_COLUMNS = (
    "mssubclass",
    "neighborhood",
    "condition1",
    "condition2",
    "functional",
    "lotconfig",
    "housestyle",
    "saletype",
    "salecondition",
)
# A missing value in these columns means that the house does not have the amenity.
AMENITY_COLUMNS = ("poolqc", "garagetype", "fence")

COLUMNS = {
    **dict.fromkeys(CONTINUOUS_COLUMNS, "double"),
    **dict.fromkeys(INTEGER_COLUMNS, "int"),
    **dict.fromkeys(
        (*GRADE_COLUMNS, *CATEGORICAL_COLUMNS, "centralair", *AMENITY_COLUMNS), "string"
    ),
    "mssubclass": "int",
}

TEST = Table("house_test", ", ".join(["id bigint", *map(" ".join, COLUMNS.items())]))
TRAIN = Table("house_train", f"{TEST.schema}, saleprice double")
