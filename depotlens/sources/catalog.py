"""Load independent datasets by source name and enforce their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from depotlens.sources.schemas import SOURCE_COLUMNS

# Read text formats as strings and cast afterwards, so that version 1.10 never becomes 1.1.
FORMAT_DEFAULTS = {
    "csv": {"header": "true", "escape": '"'},
    "json": {"primitivesAsString": "true"},
}


class SourceError(ValueError):
    """Raised when a source is missing or does not match its declared schema."""


@dataclass(frozen=True)
class SourceSpec:
    """A source location: a path in any Spark format, or a catalog name with format 'table'."""

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def load(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.options(
            **{**FORMAT_DEFAULTS.get(self.format, {}), **self.options}
        )
        if self.format == "table":
            return reader.table(self.location)
        return reader.format(self.format).load(self.location)


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Select and cast a source's declared columns, raising ``SourceError`` if any are missing.

    Setting the schema on the reader instead would silently fill missing columns with nulls.
    """
    schema = SOURCE_COLUMNS[name]
    missing = [column for column in schema if column not in df.columns]
    if missing:
        raise SourceError(
            f"source {name} lacks the declared columns {', '.join(missing)}"
        )
    return df.selectExpr(
        *(f"CAST(`{c}` AS {dtype}) AS `{c}`" for c, dtype in schema.items())
    )


class Sources(Mapping[str, DataFrame]):
    """Maps source names to DataFrames, loading and validating each on first access."""

    def __init__(
        self, spark: SparkSession, specs: Mapping[str, SourceSpec | DataFrame]
    ):
        unknown = sorted(set(specs) - set(SOURCE_COLUMNS))
        if unknown:
            raise SourceError(f"no schema is declared for {', '.join(unknown)}")
        self.spark = spark
        self._places = dict(specs)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, format: str = "parquet"
    ) -> Sources:
        """Create a catalog that reads each source from ``<folder>/<source name>.<format>``."""
        specs = {
            name: SourceSpec(f"{folder}/{name}.{format}", format)
            for name in SOURCE_COLUMNS
        }
        return cls(spark, specs)

    def replace(self, **overrides: SourceSpec | DataFrame) -> Sources:
        """Return a copy with the given sources overridden."""
        return Sources(self.spark, self._places | overrides)

    def place(self, name: str) -> SourceSpec | DataFrame:
        return self._places[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            source = self._places[name]
            df = source.load(self.spark) if isinstance(source, SourceSpec) else source
            self._opened[name] = conform_to_schema(name, df)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._places

    def __iter__(self) -> Iterator[str]:
        return iter(self._places)

    def __len__(self) -> int:
        return len(self._places)
