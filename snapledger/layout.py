"""Column layout of keyed tables, and the customer table's layout and schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

from snapledger.functions.sql import all_of, quoted_column_list, quoted, struct_expr


@dataclass(frozen=True)
class Layout:
    """A table's ordered columns and the key columns that identify a row.

    Operators keep the keys as top-level columns and pack the remaining attributes into one struct,
    the row *image*. A null image means the row is absent.
    """

    columns: tuple[str, ...]
    keys: tuple[str, ...]
    nullable_keys: tuple[str, ...] = ()
    """Key columns in which null is a valid value rather than a missing key."""

    def __post_init__(self) -> None:
        if not self.keys or not set(self.keys) <= set(self.columns):
            raise ValueError(
                f"keys {self.keys} must be some of the columns {self.columns}"
            )

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name not in self.keys)

    @property
    def image(self) -> str:
        return struct_expr(self.attributes)

    @property
    def quoted_keys(self) -> list[str]:
        return [quoted(name) for name in self.keys]

    @property
    def quoted_columns(self) -> list[str]:
        return [quoted(name) for name in self.columns]

    @property
    def key_list(self) -> str:
        return quoted_column_list(self.keys)

    @property
    def has_key(self) -> str:
        required_keys = (name for name in self.keys if name not in self.nullable_keys)
        return all_of(f"{quoted(name)} IS NOT NULL" for name in required_keys)

    def pack(self, image_column: str) -> list[str]:
        """Return select expressions for the keys and the row image, aliased as ``image_column``."""
        return [*self.quoted_keys, f"{self.image} AS {image_column}"]

    def unpack(self, image_column: str) -> list[str]:
        """Return select expressions for all columns in order. A null image yields null non-key columns."""
        return [
            (
                quoted(name)
                if name in self.keys
                else f"{image_column}.{quoted(name)} AS {quoted(name)}"
            )
            for name in self.columns
        ]


# Customer feed columns in file order. All are strings.
CUSTOMER = Layout(
    columns=(
        "entity_id",
        "customer_number",
        "valid_from_date",
        "valid_to_date",
        "gender_code",
        "last_name",
        "first_name",
        "birth_date",
        "country_code",
        "postal_code",
        "city",
        "street",
    ),
    keys=("customer_number",),
)
CUSTOMER_SCHEMA = StructType(
    [StructField(name, StringType()) for name in CUSTOMER.columns]
)
ADDRESS_COLUMNS = ("country_code", "postal_code", "city", "street")
OPEN_END_DATE = "9999-12-31"
