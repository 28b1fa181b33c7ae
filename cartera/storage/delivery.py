"""Write each report to its own folder, overwriting any previous output.

A sorted report keeps its row order when its part files are read in filename order.
"""

from pyspark.sql import DataFrame

# RFC 4180 quoting. An unquoted empty field is null and a quoted one is an empty string.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Set nullValue to a sentinel that never occurs, or the reader would parse empty strings as null.
_CSV_READ_OPTIONS = {"multiLine": True, "mode": "FAILFAST", "nullValue": "\uffff"}


def deliver_parquet(report: DataFrame, output_folder: str, name: str) -> DataFrame:
    """Write the report as Parquet to ``<output_folder>/<name>`` and read it back."""
    location = f"{output_folder}/{name}"
    report.write.parquet(location, mode="overwrite")
    return report.sparkSession.read.schema(report.schema).parquet(location)


def deliver_delimited(
    report: DataFrame, output_folder: str, name: str, delimiter: str = ";"
) -> DataFrame:
    """Write the report as delimited UTF-8 text with a header and read it back.

    Leading and trailing spaces, quotes, delimiters and newlines in values survive the round trip.
    """
    location = f"{output_folder}/{name}"
    report.write.csv(location, mode="overwrite", sep=delimiter, **_CSV_OPTIONS)
    reader = report.sparkSession.read.schema(report.schema)
    return reader.csv(location, sep=delimiter, **_CSV_OPTIONS, **_CSV_READ_OPTIONS)
