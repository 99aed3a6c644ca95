"""Jobs whose input is a file rather than a directory of tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from flatlens.sources import csv_files, csv_lines
from flatlens.sources.output import Output


def import_combined_csv(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Import one large CSV file in parallel, numbering its records in file order.

    ``record_no`` is a record's position after the header and is the sort key for deduplication.
    Malformed records keep their numbers and are quarantined in ``csv_rejects``. The source file is
    not modified.
    """
    records = csv_lines.parse_records(
        csv_files.read_csv_records(spark, csv_path), any_double=True
    )
    output = Output(spark, output_dir)
    observation = Observation()
    metrics = count("*").alias("records"), count("reason").alias("rejected")
    accepted = csv_lines.accepted_lines(records.observe(observation, *metrics))
    imported = output.write(
        "imported_listings", accepted.withColumnRenamed("line_id", "record_no")
    )
    # Skip the second scan of the file if no records were rejected.
    rejects = csv_lines.rejected_lines(records).filter(
        lit(observation.get["rejected"] > 0)
    )
    output.write("csv_rejects", rejects)
    output.report("import_counts", **observation.get)
    return imported
