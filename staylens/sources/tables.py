"""Typed readers for the rental tables.

Every reader accepts either a stored Parquet table or tab-separated text
with a header line. Columns are always found by their header name, converted
with ``try_cast`` (a value that does not convert becomes null instead of
failing the job), and columns beyond the named ones pass through unchanged.
The one exception is the listing-to-neighbourhood map, whose two columns are
named by position because its header is not reliable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.sources import paths

# Column name -> Spark SQL type, in the order the readers return them.
LISTING_SCHEMA = {
    "id": "bigint", "name": "string", "host_id": "bigint", "host_name": "string",
    "city": "string", "room_type": "string", "price": "string",
    "reviews_per_month": "double", "beds": "int", "latitude": "double",
    "longitude": "double", "amenities": "string", "description": "string",
}
SCRAPE_SCHEMA = {"capture_id": "bigint", "scrape_date": "date", **LISTING_SCHEMA, "availability_365": "int"}
CALENDAR_SCHEMA = {"listing_id": "bigint", "date": "date", "available": "string"}
REVIEW_SCHEMA = {
    "listing_id": "bigint", "id": "bigint", "date": "date", "reviewer_id": "bigint",
    "reviewer_name": "string", "comments": "string",
}
LABEL_SCHEMA = {"id": "bigint", "neighbourhood": "string"}
MAP_SCHEMA = {"id": "bigint", "neighbourhood": "string"}
NEIGHBOURHOOD_SCHEMA = {
    "feature_idx": "int", "neighbourhood": "string", "neighbourhood_group": "string",
    "geometry": "string",
}

_TEXT_SUFFIXES = (".tsv", ".csv", ".txt", ".tab")
_JSON_SUFFIXES = (".geojson", ".json")


# A missing field is told from an empty one by a value that no text holds.
TEXT_OPTIONS = {"sep": "\t", "header": "true", "quote": '"', "escape": '"', "nullValue": "\0",
                "multiLine": "true", "inferSchema": "false", "mode": "PERMISSIVE"}
ONE_LINE = {"multiLine": "false"}


def is_text(path: str, fmt: str | None = None) -> bool:
    if fmt is not None:
        return fmt in ("tsv", "csv", "text")
    return path.rstrip("/").lower().endswith(_TEXT_SUFFIXES)


def read_raw(spark: SparkSession, path: str, fmt: str | None = None,
             **options: str) -> DataFrame:
    """Read a table as stored: Parquet, or tab-separated text as all-string columns.

    Text is read with a header, ``"`` as both quote and escape character (so
    doubled quotes inside a quoted field are unescaped) and ``multiLine`` on,
    because descriptions and comments hold newlines. A missing field reads as
    null and a quoted empty one as an empty string. A multi-line text file is
    read by one task, so large inputs should arrive as many files or as Parquet;
    tables without free text are read with ``multiLine`` off.
    """
    if not is_text(path, fmt):
        return spark.read.parquet(path)
    return spark.read.options(**{**TEXT_OPTIONS, **options}).csv(path)


def _convert(col: Column, current: str, target: str) -> Column:
    if current == target:
        return col
    if target == "date" and current == "string":
        # ISO year-month-day only; anything else becomes null.
        return F.try_to_date(col, "yyyy-MM-dd")
    return col.try_cast(target)


def _named(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def bind_columns(df: DataFrame, schema: dict[str, str], keep_extra: bool = True) -> DataFrame:
    """Select the named columns by name with their target types.

    A named column missing from ``df`` is an error. With ``keep_extra`` the
    remaining columns follow unchanged, in their stored order.
    """
    types = dict(df.dtypes)
    missing = [name for name in schema if name not in types]
    if missing:
        raise ValueError(f"missing column(s) {missing}; found {list(types)}")
    typed = [_convert(_named(name), types[name], target).alias(name)
             for name, target in schema.items()]
    extra = [_named(name) for name in df.columns if name not in schema] if keep_extra else []
    return df.select(*typed, *extra)


def read_listings(spark: SparkSession, path: str, fmt: str | None = None,
                  **options: str) -> DataFrame:
    """Listings with ids, beds, rates and coordinates typed; text kept as stored."""
    return bind_columns(read_raw(spark, path, fmt, **options), LISTING_SCHEMA)


def read_calendar(spark: SparkSession, path: str, fmt: str | None = None,
                  **options: str) -> DataFrame:
    """Availability calendar: ``listing_id`` bigint, ISO ``date``, raw ``available`` flag."""
    return bind_columns(read_raw(spark, path, fmt, **{**ONE_LINE, **options}), CALENDAR_SCHEMA)


def read_reviews(spark: SparkSession, path: str, fmt: str | None = None,
                 **options: str) -> DataFrame:
    """Reviews: text source columns converted to ids and dates by name."""
    return bind_columns(read_raw(spark, path, fmt, **options), REVIEW_SCHEMA)


def read_neighbourhood_labels(spark: SparkSession, path: str, fmt: str | None = None,
                              **options: str) -> DataFrame:
    """Labelled listings: ``id`` bigint and the label text, untrimmed."""
    return bind_columns(read_raw(spark, path, fmt, **{**ONE_LINE, **options}), LABEL_SCHEMA)


def read_listing_neighbourhoods(spark: SparkSession, path: str, fmt: str | None = None,
                                **options: str) -> DataFrame:
    """The two-column listing-to-neighbourhood map, named by position.

    Whatever the header says, the first column becomes ``id`` and the second
    ``neighbourhood``.
    """
    raw = read_raw(spark, path, fmt, **{**ONE_LINE, **options})
    if len(raw.columns) != 2:
        raise ValueError(f"expected two columns, found {raw.columns}")
    return bind_columns(raw.toDF("id", "neighbourhood"), MAP_SCHEMA)


def read_membership(spark: SparkSession, path: str, fmt: str | None = None,
                    **options: str) -> DataFrame:
    """The listing-to-neighbourhood membership map; see ``read_listing_neighbourhoods``."""
    return read_listing_neighbourhoods(spark, path, fmt, **options)


_FEATURE_COLLECTION = (
    "features array<struct<properties: struct<neighbourhood: string, "
    "neighbourhood_group: string>, geometry: string>>"
)


def read_neighbourhood_features(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Boundary features as ``(feature_idx, neighbourhood, neighbourhood_group, geometry)``.

    Reads either a stored table with those columns or GeoJSON
    ``FeatureCollection`` files. For GeoJSON, ``geometry`` keeps the raw
    geometry object as text and ``feature_idx`` numbers the features in file
    order (files in path order), starting at 0.
    """
    is_json = fmt in ("geojson", "json") or (
        fmt is None and path.rstrip("/").lower().endswith(_JSON_SUFFIXES))
    if not is_json:
        return bind_columns(read_raw(spark, path, fmt), NEIGHBOURHOOD_SCHEMA)
    features = (spark.read.schema(_FEATURE_COLLECTION).option("multiLine", "true").json(path)
                .select(F.input_file_name().alias("file"),
                        F.posexplode("features").alias("pos", "f")))
    # Offsets per file come from one small row per file, so no single task
    # has to number every feature.
    per_file = features.groupBy("file").agg(F.count("*").alias("n"))
    offsets = per_file.select(
        "file",
        (F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("offset"))
    return (features.join(offsets, "file")
            .select((F.coalesce("offset", F.lit(0)) + F.col("pos")).cast("int").alias("feature_idx"),
                    F.col("f.properties.neighbourhood").alias("neighbourhood"),
                    F.col("f.properties.neighbourhood_group").alias("neighbourhood_group"),
                    F.col("f.geometry").alias("geometry")))


def read_neighbourhoods(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Boundary features parsed into ``(feature_idx, neighbourhood, neighbourhood_group,
    geometry_type, polygons)``, from a stored table or GeoJSON files."""
    from staylens.functions.polygon import parse_geometry
    g = parse_geometry("geometry")
    return read_neighbourhood_features(spark, path, fmt).select(
        "feature_idx", "neighbourhood", "neighbourhood_group",
        g["geometry_type"].alias("geometry_type"), g["polygons"].alias("polygons"))


class RentalTables:
    """The rental tables of one data folder, read lazily on first use.

    ``data_dir`` holds listings, calendar, reviews, neighbourhoods,
    neighbourhood_labels, listing_neighbourhoods and, for the reports that compare
    scrapes, listing_scrapes, each as
    ``<name>.parquet`` or as tab-separated ``<name>.tsv`` / ``<name>.csv``.
    With ``fmt=None`` each table's form is found by looking for those names
    in that order; ``fmt`` forces one suffix for all.
    """

    SUFFIXES = ("parquet", "tsv", "csv")

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        if self.fmt:
            return f"{self.data_dir}/{name}.{self.fmt}"
        for suffix in self.SUFFIXES:
            candidate = f"{self.data_dir}/{name}.{suffix}"
            if paths.exists(self.spark, candidate):
                return candidate
        return f"{self.data_dir}/{name}.parquet"

    def _format(self, path: str) -> str:
        return path.rsplit(".", 1)[1]

    @property
    def listings(self) -> DataFrame:
        path = self.path("listings")
        return read_listings(self.spark, path, self._format(path))

    @property
    def listing_scrapes(self) -> DataFrame:
        """Listings as captured at several scrape dates."""
        path = self.path("listing_scrapes")
        return bind_columns(read_raw(self.spark, path, self._format(path)), SCRAPE_SCHEMA)

    @property
    def calendar(self) -> DataFrame:
        path = self.path("calendar")
        return read_calendar(self.spark, path, self._format(path))

    @property
    def reviews(self) -> DataFrame:
        path = self.path("reviews")
        return read_reviews(self.spark, path, self._format(path))

    @property
    def neighbourhoods(self) -> DataFrame:
        path = self.path("neighbourhoods")
        return read_neighbourhood_features(self.spark, path, self._format(path))

    @property
    def neighbourhood_labels(self) -> DataFrame:
        path = self.path("neighbourhood_labels")
        return read_neighbourhood_labels(self.spark, path, self._format(path))

    @property
    def listing_neighbourhoods(self) -> DataFrame:
        path = self.path("listing_neighbourhoods")
        return read_listing_neighbourhoods(self.spark, path, self._format(path))
