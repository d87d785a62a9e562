"""CSV files: one set of options for all readers and writers, and exports whose headers differ.

With these options commas, quotes, backslashes, line breaks and outer white space in text
survive being written and read; empty text is read as NULL.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

# UTC with offset and microseconds, readable by the lenient block-time parser.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": True, "escape": '"', "lineSep": "\n", "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# Header lines read at a time when many files are opened.
HEADER_READERS = 16


def read_csv(spark: SparkSession, paths: str | list[str], schema=None, multi_line: bool = True) -> DataFrame:
    """Headered CSV files that share one header, all columns as text unless ``schema`` types them.

    Values may hold line breaks, so each file is one task. For few and very large files known
    to hold none, ``multi_line=False`` lets Spark split them.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multi_line)
    return (reader.schema(schema) if schema else reader).csv(paths)


def read_exports(spark: SparkSession, paths: list[str], resolve, multi_line: bool = True) -> DataFrame:
    """CSV exports with different headers as one table of text columns, NULL where a file lacks one.

    ``paths`` are files or folders. ``resolve`` maps the columns of the files that share a header,
    so each file is judged by its own header. Files that share one are read together.
    Files without any content are passed over.
    """
    files = spark.read.text(paths).inputFiles()
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        headers = list(pool.map(lambda file: tuple(read_csv(spark, file).columns), files))
    same = defaultdict(list)
    for file, header in zip(files, headers):
        if header:
            same[header].append(file)
    if not same:
        raise ValueError(f"no CSV file with a header in {paths}")
    tables = [resolve(read_csv(spark, group, multi_line=multi_line)) for group in same.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
