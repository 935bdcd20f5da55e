"""Jobs that compute and write rates per key."""

from pyspark.sql import SparkSession

from matrixframe.functions.text import escape_field
from matrixframe.jobs.outputs import (
    REPORT_DIR,
    RESULT_DIR,
    JobResult,
    get_or_build_intermediate,
    read_published_table,
)
from matrixframe.operators.clicks import REFERRER_AD_KEYS, attribute_clicks, click_rates
from matrixframe.operators.rates import rate_by_key
from matrixframe.sources import files
from matrixframe.sources.formats import read_flags
from matrixframe.sources.sinks import write_keyed, write_table
from matrixframe.sources.tables import SCHEMAS

_FLAGS_SCHEMA = "referrer string, ad_id string, clicked int"


def click_through_rates(
    spark: SparkSession, impressions_path: str, clicks_path: str, output_path: str
) -> JobResult:
    """Write ``referrer<TAB>ad_id<TAB>rate`` from Parquet impression and click logs, in two stages.

    The first stage persists a 0/1 click flag per impression, and a restarted job resumes from those flags. In the
    text output, tabs and line breaks are escaped and null is ``\\N``. The returned rows, also saved as the report,
    include the counts.
    """

    def write_click_flags(path: str) -> None:
        impression_log = spark.read.schema(SCHEMAS["impression_log"]).parquet(
            impressions_path
        )
        click_log = spark.read.schema(SCHEMAS["click_log"]).parquet(clicks_path)
        attribute_clicks(impression_log, click_log).select(
            *REFERRER_AD_KEYS, "clicked"
        ).write.parquet(path)

    with files.new_folder(spark, output_path) as staging_dir:
        flags_path = get_or_build_intermediate(
            spark, [impressions_path, clicks_path], output_path, write_click_flags
        )
        rates = write_table(
            click_rates(spark.read.schema(_FLAGS_SCHEMA).parquet(flags_path)),
            files.join(staging_dir, REPORT_DIR),
        )
        escaped = rates.withColumns(
            {name: escape_field(name) for name in REFERRER_AD_KEYS}
        )
        write_keyed(
            escaped, files.join(staging_dir, RESULT_DIR), REFERRER_AD_KEYS, "rate"
        )
    return JobResult(read_published_table(rates, output_path, REPORT_DIR))


def flag_rates(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Write ``flag_key<TAB>rate``, the fraction of each key's flags that are 1, over all flag files under a path.

    The returned rows, also saved as the report, are ``(flag_key, hits, total, rate)``.
    """
    with files.new_folder(spark, output_path) as staging_dir:
        rates = write_table(
            rate_by_key(read_flags(spark, input_path), ["flag_key"], "flag"),
            files.join(staging_dir, REPORT_DIR),
        )
        write_keyed(rates, files.join(staging_dir, RESULT_DIR), ["flag_key"], "rate")
    return JobResult(read_published_table(rates, output_path, REPORT_DIR))
