"""The nine dashboard tables and the atomic releases that publish them.

Every table write goes to a new directory. The plain-text ``RELEASE`` manifest lists the current
directories and is replaced atomically once all tables in a run are complete. Readers that resolve
all paths from one read of the manifest never see a partial table or tables from two releases.
After the release number, each line has three tab-separated fields: a table's file name, directory
and ``layout`` shard count (0 if unsharded). Every manifest is archived under ``releases/``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from epitally.sources.tables import parse_column_types
from epitally.storage.files import read_csv, write_csv, write_parquet
from epitally.storage.folders import (
    list_names,
    read_text,
    input_size_exceeds,
    write_text_atomically,
)
from epitally.storage.layout import SHARD_COLUMN, ShardLayout
from epitally.storage.versions import get_next_version_path

FORMATS = ("csv", "parquet")
RELEASE_FILE = "RELEASE"

# Uncompressed CSV panels are about ten times their input size, and each release has its own copy.
PLAIN_CSV_INPUT_BYTES = 16 << 20

# Lookup key for the two panel tables.
COUNTY_FIPS_KEY = ("state", "fips")

COUNTY_CASES_SCHEMA = """
    state string, date date, county string, fips string, population bigint, cases bigint,
    new_cases bigint, new_cases_avg double, new_cases_100k double, new_cases_100k_avg double"""

OCCUPANCY_METRICS_SCHEMA = """
    inpatient_beds double, inpatient_beds_occupied double, inpatient_percent_occupied double,
    icu_beds double, icu_beds_occupied double, icu_percent_occupied double"""

OCCUPANCY_SCHEMA = f"""
    state string, county string, fips string, collection_week date, {OCCUPANCY_METRICS_SCHEMA}"""


@dataclass(frozen=True)
class TableSpec:
    """A published table's schema and the sort order or shard keys that its readers rely on."""

    schema: str
    order: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return list(parse_column_types(self.schema))


TABLES = {
    "zip_crosswalk": TableSpec("state string, zip string, fips string, county string"),
    "county_occupancy_weekly": TableSpec(
        OCCUPANCY_SCHEMA, ("state", "collection_week", "fips")
    ),
    "county_occupancy_latest": TableSpec(OCCUPANCY_SCHEMA),
    "county_daily": TableSpec(
        f"""{COUNTY_CASES_SCHEMA}, deaths bigint, new_deaths bigint, new_deaths_avg double,
        new_tests bigint, new_tests_avg double, pos double, pos_avg double,
        inpatient_percent_occupied double, icu_percent_occupied double""",
        keys=COUNTY_FIPS_KEY,
    ),
    "zip_daily": TableSpec(
        """state string, date date, zip string, cases bigint, new_cases bigint,
        population bigint, cases_per_100k double, fips string, county string""",
        keys=COUNTY_FIPS_KEY,
    ),
    "age_snapshot": TableSpec(
        "state string, age string, confirmed_cases bigint, deaths bigint"
    ),
    "race_snapshot": TableSpec(
        "state string, race string, confirmed_cases bigint, deaths bigint"
    ),
    "state_daily": TableSpec(
        """state string, date date, acute bigint, icu bigint, total_hospit bigint,
        total_hospit_avg double, new_tests bigint, new_tests_avg double, total_tests bigint,
        positives bigint, pos double, pos_avg double, cases bigint, new_cases bigint,
        avg_new_cases double, deaths bigint, new_deaths bigint, avg_new_deaths double""",
        ("state", "date"),
    ),
    "county_names": TableSpec(
        "state string, county_name string, county string, fips string",
        ("state", "position"),
    ),
}


class UnknownTableError(LookupError):
    """Raised when a name does not match any published table."""


class TableVersion(NamedTuple):
    """A table version's directory, relative to the publication, and shard count (0 if unsharded)."""

    folder: str
    shards: int = 0


def gathered_by_county(rows: DataFrame) -> DataFrame:
    """Rebalance panel rows by county shard before writing."""
    return ShardLayout.of(rows, COUNTY_FIPS_KEY).gather(rows)


def gathered_histories(histories: DataFrame) -> DataFrame:
    """Repartition ZIP histories by county shard and ZIP before unpivoting them into a panel."""
    return ShardLayout.of(histories, COUNTY_FIPS_KEY).gather_series(histories, "zip")


@dataclass(frozen=True)
class Release:
    """A point-in-time snapshot of the published tables, unaffected by later runs."""

    publication: Publication
    number: int
    versions: Mapping[str, TableVersion]

    def has(self, name: str) -> bool:
        """Return whether this release includes the table."""
        return self.publication.file_name(name) in self.versions

    def version(self, name: str) -> TableVersion:
        """Return the table's version in this release."""
        if not self.has(name):
            raise FileNotFoundError(
                f"{name} has not been released in {self.publication.folder}"
            )
        return self.versions[self.publication.file_name(name)]

    def path(self, name: str) -> str:
        """Return the table's data directory."""
        return f"{self.publication.folder}/{self.version(name).folder}"

    def layout(self, name: str) -> ShardLayout:
        """Return the layout of a sharded table."""
        num_shards = self.version(name).shards
        if not num_shards:
            raise ValueError(f"{name} is not laid out by key")
        return ShardLayout(TABLES[name].keys, num_shards)

    def scan(self, name: str) -> DataFrame:
        """Read the table with its declared schema, plus the ``shard`` column if it is sharded."""
        spark = self.publication.spark
        path = self.path(name)
        schema = TABLES[name].schema + (
            f", {SHARD_COLUMN} bigint" if self.version(name).shards else ""
        )
        if self.publication.file_format == "csv":
            return read_csv(spark, path, schema)
        return spark.read.schema(schema).parquet(path)

    def read(self, name: str, order_as: str | None = None) -> DataFrame:
        """Read the full table. ``order_as`` names an extra column that sorts rows in write order."""
        df = self.scan(name)
        position_sql = "_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()"
        result_df = (
            df.withColumn(order_as, expr(f"struct({position_sql})")) if order_as else df
        )
        return result_df.drop(SHARD_COLUMN)

    def create_view(self, name: str) -> DataFrame:
        """Register the table as a temporary view with the same name and return its DataFrame."""
        df = self.read(name)
        df.createOrReplaceTempView(name)
        return df


@dataclass(frozen=True)
class Publication:
    """A directory of published tables, each versioned under ``<name>.<file_format>``.

    The dashboard loads CSV. Parquet is cheaper for other Spark jobs to read and, unlike CSV,
    distinguishes null from the strings ``NA`` and ``""``. Only one application may write at a time.

    A panel's CSV files are gzipped if its input size exceeds ``PLAIN_CSV_INPUT_BYTES``. Set
    ``plain_csv`` if readers need uncompressed files.
    """

    spark: SparkSession
    folder: str
    file_format: str = "csv"
    plain_csv: bool = False

    # Serializes manifest updates when tables are written concurrently.
    _switching = Lock()

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"file_format must be one of {FORMATS}, not {self.file_format!r}"
            )

    def file_name(self, name: str) -> str:
        """Return the table's name in storage, ``<name>.<file_format>``."""
        if name not in TABLES:
            raise UnknownTableError(f"{name!r} is not one of {', '.join(TABLES)}")
        return f"{name}.{self.file_format}"

    def release(self, number: int | None = None) -> Release:
        """Load release ``number``, defaulting to the current release. Release 0 has no tables."""
        manifest = read_text(self.spark, self._release_file(number))
        if manifest is None and number:
            raise FileNotFoundError(f"there is no release {number} in {self.folder}")
        header, *lines = (manifest or "release 0").splitlines()
        entries = (line.split("\t") for line in lines)
        versions = {
            name: TableVersion(folder, int(num_shards))
            for name, folder, num_shards in entries
        }
        return Release(self, int(header.split()[-1]), versions)

    def stage(
        self, name: str, rows: DataFrame, label: str | None = None
    ) -> TableVersion:
        """Write a new table version that stays invisible to readers until it is published.

        ``rows`` must contain the table's schema and sort columns. Panels should first be rebalanced
        with ``gathered_by_county``. ``label`` is appended to the version's directory name.
        """
        path = get_next_version_path(self.spark, self._home(name), label)
        spec = TABLES[name]
        rows = (rows.orderBy(*spec.order) if spec.order else rows).select(*spec.columns)
        write = write_csv if self.file_format == "csv" else write_parquet
        version = TableVersion(path.removeprefix(f"{self.folder}/"))
        if not spec.keys:
            write(rows, path)
            return version
        allow_gzip = self.file_format == "csv" and not self.plain_csv
        if allow_gzip and input_size_exceeds(rows, PLAIN_CSV_INPUT_BYTES):
            write = partial(write_csv, gzip=True)
        layout = ShardLayout.of(rows, spec.keys)
        write(layout.with_shard(rows), path, [SHARD_COLUMN])
        if not any(
            entry.startswith(SHARD_COLUMN) for entry in list_names(self.spark, path)
        ):
            # Write an empty partition so that a table with no rows still exposes its columns.
            write(rows.limit(0), f"{path}/{layout.folder_of()}")
        return version._replace(shards=layout.shards)

    def put_in_force(self, staged: Mapping[str, TableVersion]) -> Release:
        """Atomically publish the staged versions, leaving other tables unchanged."""
        with self._switching:
            previous_release = self.release()
            versions = {
                **previous_release.versions,
                **{self.file_name(n): v for n, v in staged.items()},
            }
            number = previous_release.number + 1
            lines = (
                f"{name}\t{v.folder}\t{v.shards}\n"
                for name, v in sorted(versions.items())
            )
            manifest = f"release {number}\n{''.join(lines)}"
            for file in (self._release_file(number), self._release_file()):
                write_text_atomically(self.spark, file, manifest)
        return Release(self, number, versions)

    def write(self, name: str, rows: DataFrame, label: str | None = None) -> Release:
        """Stage and publish a single table."""
        return self.put_in_force({name: self.stage(name, rows, label)})

    def has(self, name: str) -> bool:
        """Return whether the current release includes the table."""
        return self.release().has(name)

    def read(self, name: str) -> DataFrame:
        """Read the table's current version. Use one ``release`` for consistent multi-table reads."""
        return self.release().read(name)

    def _home(self, name: str) -> str:
        return f"{self.folder}/{self.file_name(name)}"

    def _release_file(self, number: int | None = None) -> str:
        return f"{self.folder}/" + (
            RELEASE_FILE if number is None else f"releases/{number:010d}"
        )
