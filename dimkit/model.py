"""Warehouse schema definitions: three feeds, two dimensions and one fact table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

# Markers for open and closed dimension versions.
CURRENT = "Y"
CLOSED = "N"
OPEN_END_DATE = date(9999, 12, 31)

# Sort order for feed records: load date, then arrival sequence number.
ARRIVAL_ORDER = ("load_date", "row_id")

# Column names mapped to Spark SQL type names, in table order.
TableSchema = dict[str, str]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema to the DDL string accepted by Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


class Field(NamedTuple):
    """A feed's string field, with its names in the source files, the Parquet archive and the curated table."""

    delivered: str
    archived: str
    name: str


@dataclass(frozen=True)
class Feed:
    """A source feed and its curation settings."""

    name: str
    file_format: str
    archive_table: str
    curated_table: str
    key: str
    fields: tuple[Field, ...]
    audit_column: str = "updated_date"
    trimmed: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name != self.key]

    @property
    def delivered_key(self) -> str:
        return next(field.delivered for field in self.fields if field.name == self.key)

    @property
    def archive_layout(self) -> TableSchema:
        return {
            "row_id": "bigint",
            **{field.archived: "string" for field in self.fields},
            "load_date": "date",
        }

    @property
    def delivery_layout(self) -> TableSchema:
        return {
            "row_id": "bigint",
            **{field.delivered: "string" for field in self.fields},
            "load_date": "date",
        }

    @property
    def record_layout(self) -> TableSchema:
        return {
            "row_id": "bigint",
            **dict.fromkeys(self.columns, "string"),
            "load_date": "date",
        }

    @property
    def curated_layout(self) -> TableSchema:
        return {
            **dict.fromkeys(self.columns, "string"),
            self.audit_column: "timestamp_ntz",
        }


@dataclass(frozen=True)
class Dimension:
    """A type 2 slowly changing dimension: one row per version, valid on ``[start_date, end_date)``.

    A change in a ``tracked`` attribute creates a new version. ``carried`` attributes are stored with each version
    but do not trigger one.
    """

    name: str
    key: str
    surrogate: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def member_columns(self) -> list[str]:
        return [self.key, *self.tracked, *self.carried]

    @property
    def layout(self) -> TableSchema:
        return {
            self.surrogate: "bigint",
            **dict.fromkeys(self.member_columns, "string"),
            "start_date": "date",
            "end_date": "date",
            "is_current": "string",
        }


BROKERS = Feed(
    name="broker",
    file_format="csv",
    archive_table="raw_brokers",
    curated_table="curated_brokers",
    key="broker_id",
    fields=(
        Field("broker_id", "broker_id", "broker_id"),
        Field("broker_name", "broker_name", "broker_name"),
        Field("company_name", "company_name", "company_name"),
    ),
    audit_column="created_at",
    trimmed=("broker_id", "broker_name", "company_name"),
)

LISTINGS = Feed(
    name="listing",
    file_format="json",
    archive_table="raw_listings",
    curated_table="curated_properties",
    key="property_id",
    fields=(
        Field("propertyId", "propertyid", "property_id"),
        Field("brokerId", "brokerid", "broker_id"),
        Field("type", "propertytype", "property_type"),
        Field("bedrooms", "bedrooms", "bedrooms"),
        Field("city", "city", "city"),
        Field("price", "price", "price"),
        Field("listingDate", "listingdate", "listing_date"),
    ),
)

TRANSACTIONS = Feed(
    name="transaction",
    file_format="csv",
    archive_table="raw_transactions",
    curated_table="curated_transactions",
    key="transaction_id",
    fields=(
        Field("Transaction_ID", "transaction_id", "transaction_id"),
        Field("Property_ID", "property_id", "property_id"),
        Field("SalePrice", "saleprice", "sale_price"),
        Field("SaleDate", "saledate", "sale_date"),
        Field("TaxAmount", "taxamount", "tax_amount"),
    ),
)

FEEDS = (BROKERS, LISTINGS, TRANSACTIONS)

DIM_BROKER = Dimension(
    "broker",
    key="broker_id",
    surrogate="broker_key",
    tracked=("broker_name", "company_name"),
)

DIM_PROPERTY = Dimension(
    "property",
    key="property_id",
    surrogate="property_key",
    tracked=("broker_id", "property_type", "bedrooms", "city", "price"),
    carried=("listing_date",),
)

DIMENSIONS = (DIM_BROKER, DIM_PROPERTY)
DIMENSION_BY_FEED = {BROKERS: DIM_BROKER, LISTINGS: DIM_PROPERTY}

FACT_TABLE = "fact_sales"
FACT_KEY = "transaction_id"
FACT_SCHEMA: TableSchema = {
    "transaction_id": "string",
    "property_id": "string",
    "broker_id": "string",
    "sale_date": "string",
    "sale_price": "string",
    "tax_amount": "string",
    "updated_date": "timestamp_ntz",
}

# The primary key and schema of each table in the star schema.
STAR_TABLES: dict[str, tuple[str, TableSchema]] = {
    **{
        dimension.table: (dimension.surrogate, dimension.layout)
        for dimension in DIMENSIONS
    },
    FACT_TABLE: (FACT_KEY, FACT_SCHEMA),
}
