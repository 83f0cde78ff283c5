"""The organization record schema: its nine fields and their names in each format."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame


class Field(NamedTuple):
    """A record field definition. ``number`` is both its CSV position and its message field number."""

    number: int
    name: str
    type: str
    csv_name: str
    json_name: str
    wide_name: str

    @property
    def is_text(self) -> bool:
        return self.type == "string"

    @property
    def zero(self) -> str | int:
        """The default value used when the field is missing or null."""
        return "" if self.is_text else 0


# The record schema shared by all storage formats.
FIELDS = (
    Field(1, "idx", "int", "Index", "index", "idx"),
    Field(2, "org", "string", "Organization Id", "org", "id"),
    Field(3, "org_name", "string", "Name", "name", "org_name"),
    Field(4, "website", "string", "Website", "website", "website"),
    Field(5, "country", "string", "Country", "country", "ctry"),
    Field(6, "description", "string", "Description", "description", "descr"),
    Field(7, "founded", "int", "Founded", "founded", "founded"),
    Field(8, "industry", "string", "Industry", "industry", "industry"),
    Field(9, "no_emp", "int", "Number of employees", "noEmp", "no_emp"),
)
FIELD_NAMES = tuple(field.name for field in FIELDS)
NON_KEY_FIELD_NAMES = tuple(name for name in FIELD_NAMES if name != "org")

# Maps each value list name to the field validated against it.
CHECKED_FIELDS = {"Ctry": "country", "Ind": "industry"}

DEFAULT_SHARDS = 32


def record_schema(field_names: Sequence[str] = FIELD_NAMES) -> str:
    """Return the DDL schema string for the given fields."""
    return ", ".join(
        f"{field.name} {field.type}" for field in FIELDS if field.name in field_names
    )


def fill_zero_values(
    df: DataFrame, field_names: Sequence[str] = FIELD_NAMES
) -> DataFrame:
    """Replace nulls in the given fields with 0 or the empty string, depending on the field type."""
    return df.fillna(
        {field.name: field.zero for field in FIELDS if field.name in field_names}
    )
