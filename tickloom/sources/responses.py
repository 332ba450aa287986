"""Parse stored JSON responses into rows.

Each response body is an object whose ``results`` array holds bars or articles. A malformed or
truncated body yields no records and does not affect other responses.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tickloom import schemas
from tickloom.functions.calendar import epoch_millis_date
from tickloom.operators.series import Series, running_sum
from tickloom.sources.files import list_names
from tickloom.sources.formats import empty_table, require_path

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Maps bar column names to the feed's JSON field names.
_BAR_FIELDS = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v"}


def read_response_files(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a directory of responses using ``schemas.BAR_RESPONSES`` or ``NEWS_PAGES``.

    Bar responses are stored as ``ticker=<ticker>/<response_id>.json``, and news pages as
    ``ticker=<ticker>/page_no=<page_no>/<response_id>.json``. Directory names use the same escaping
    as Spark's ``partitionBy``.
    """
    if not list_names(spark, require_path(spark, folder)):
        return empty_table(spark, schema)
    partition_fields = [
        field for field in schema if field.name not in ("response_id", "body")
    ]
    reader = spark.read.schema(
        StructType([StructField("body", StringType()), *partition_fields])
    )
    files_df = reader.text(folder, wholetext=True, pathGlobFilter="*.json")
    file_name = F.col("_metadata.file_name")
    name_error = F.raise_error(
        F.format_string("%s is not named <response_id>.json", file_name)
    )
    response_id = F.coalesce(
        F.substring_index(file_name, ".", 1).try_cast("long"), name_error
    )
    return files_df.withColumn("response_id", response_id).select(*schema.names)


def parse_bodies(responses: DataFrame, element_schema: StructType) -> DataFrame:
    """Parse ``body`` and replace it with ``readable``, typed ``results`` and ``next_url``."""
    body, document = F.col("body"), F.col("document")
    # A non-object element makes the whole typed array null. This is rare, so only affected bodies
    # fall back to parsing each element separately.
    fallback_results = F.transform(
        _extract_json_objects(body),
        lambda text: F.from_json(text, element_schema, _STRICT_JSON_OPTIONS),
    )
    sentinel_checks = [
        F.get("sealed", index)["seal"] == F.xxhash64(body) for index in (0, 2)
    ]
    is_well_formed = (F.size("sealed") == 3) & sentinel_checks[0] & sentinel_checks[1]
    return (
        responses.withColumn(
            "sealed", _parse_with_sentinels(body, ArrayType(element_schema))
        )
        .withColumn("document", F.when(is_well_formed, F.get("sealed", 1)))
        .withColumns(
            {
                "readable": document.isNotNull(),
                "results": F.when(
                    document.isNotNull(),
                    F.coalesce("document.results", fallback_results),
                ),
                "next_url": document["next_url"],
            }
        )
        .drop("body", "sealed", "document")
    )


def parse_bar_responses(responses: DataFrame) -> DataFrame:
    """Parse bar responses and deduplicate them by ``response_id``."""
    return parse_bodies(responses, schemas.BAR_ELEMENT).dropDuplicates(["response_id"])


def parse_news_pages(pages: DataFrame) -> DataFrame:
    """Parse news pages and deduplicate them by ``response_id``, keeping one row per fetch."""
    return parse_bodies(pages, schemas.NEWS_ELEMENT).dropDuplicates(["response_id"])


def explode_results(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``results`` into one row per element, with its fields and 1-based ``element_no``."""
    # An inner explode would add a filter on `results`, causing the body to be parsed twice.
    exploded_df = parsed_df.select(
        "*", F.posexplode_outer("results").alias("index", "element")
    )
    return exploded_df.filter(F.col("index").isNotNull()).select(
        "response_id",
        (F.col("index") + 1).alias("element_no"),
        "ticker",
        *extra_columns,
        "element.*",
    )


def flatten_bars(responses: DataFrame) -> DataFrame:
    """Flatten parsed responses into raw bars without cleaning. Unparseable values are null."""
    return explode_results(responses).select(
        "response_id",
        "element_no",
        "ticker",
        epoch_millis_date(F.col("t")).alias("date"),
        *(F.col(field).alias(name) for name, field in _BAR_FIELDS.items()),
    )


def flatten_news(pages: DataFrame) -> DataFrame:
    """Flatten parsed pages into raw articles, numbered per ticker in page order.

    Only the page sizes are sorted to compute offsets. Articles stay partitioned by response, which
    avoids skew when one ticker has most of the news.
    """
    page_series = Series(("ticker",), ("page_no", "response_id"))
    page_sizes = pages.select(
        "ticker", "page_no", "response_id", F.array_size("results").alias("size")
    )
    page_offset = running_sum(F.col("size")).before()
    offsets = page_series.accumulate(page_series.split(page_sizes), earlier=page_offset)
    pages_with_offsets = pages.join(
        offsets.select("response_id", "earlier"), "response_id"
    )
    ingest_seq = F.zeroifnull("earlier") + F.col("element_no")
    return explode_results(pages_with_offsets, "earlier").select(
        "ticker", ingest_seq.alias("ingest_seq"), *schemas.NEWS_ELEMENT.names
    )


def failed_downloads(responses: DataFrame) -> DataFrame:
    """Return the parsed bar responses that contain no bars, with the failure reason."""
    reason = F.when(F.col("readable"), "no_results").otherwise("unreadable")
    empty_responses = responses.filter(F.zeroifnull(F.array_size("results")) == 0)
    return empty_responses.select("response_id", "ticker", reason.alias("reason"))


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the parsed news pages whose body is not a complete JSON object."""
    return pages.filter(~F.col("readable")).select("response_id", "ticker", "page_no")


def bars_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw bars from a directory of JSON responses."""
    responses = read_response_files(spark, folder, schemas.BAR_RESPONSES)
    return flatten_bars(parse_bar_responses(responses))


def news_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw articles from a directory of JSON pages."""
    return flatten_news(
        parse_news_pages(read_response_files(spark, folder, schemas.NEWS_PAGES))
    )


def _parse_with_sentinels(body: Column, results_type: DataType) -> Column:
    """Parse ``body`` as an array element between two sentinels that contain its hash.

    ``from_json`` ignores trailing content after the first value. A body that is not exactly one
    JSON value shifts a sentinel out of position, and the hash prevents it from forging one.
    """
    document_schema = (
        StructType().add("results", results_type).add("next_url", StringType())
    )
    schema = StructType().add(
        "values", ArrayType(document_schema.add("seal", LongType()))
    )
    sentinel = F.format_string('{"seal":%s}', F.xxhash64(body))
    wrapped = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        body,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)["values"]


def _extract_json_objects(body: Column) -> Column:
    """Return the JSON text of each object in ``results``, with null for non-object elements.

    A string value can look like an object, so types are detected on a copy with all strings empty.
    """
    array_type = ArrayType(StringType())
    element_texts, results_json = (
        F.get(_parse_with_sentinels(body, data_type), 1)["results"]
        for data_type in (array_type, StringType())
    )
    masked_texts = F.from_json(
        F.regexp_replace(results_json, _JSON_STRING_PATTERN, '""'),
        array_type,
        _STRICT_JSON_OPTIONS,
    )
    return F.zip_with(
        element_texts,
        masked_texts,
        lambda text, masked: F.when(masked.startswith("{"), text),
    )
