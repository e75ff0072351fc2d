"""Read many CSV files whose columns differ from file to file.

Spark's CSV source applies one header to all files and does not expose line numbers. Here each
line carries the positions of the requested columns, resolved from its own file's header.

A byte-order mark is ignored, lines end at LF or CRLF, and blank lines are skipped. Commas separate
fields except inside double quotes, where a doubled quote is an escaped quote. Absent columns and
missing or empty fields are null. ``row_no`` numbers a file's data rows from 1.

With ``multiline``, a line break inside quotes is part of the field. A record that spans lines must
be properly quoted or an error is raised, since a stray quote could merge adjacent records.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.literals import string
from marketlens.operators.keyed import aggregate, join_lookup_table, shared
from marketlens.operators.ranking import with_row_numbers
from marketlens.workspace import materialise

_BOM_PATTERN = string("^\N{ZERO WIDTH NO-BREAK SPACE}")
_LINE_END_PATTERN = string(r"\r?\n")
_TRAILING_CR_PATTERN = string(r"\r\z")
_NON_BLANK_PATTERN = string(r"\P{IsWhite_Space}")
_FIELD_PATTERN = string(r',((?:[^,"]++|"[^"]*+"?+)*+)')
_QUOTED_FIELD_PATTERN = string(r'"((?:[^"]++|"")*+)"?+')
_RECORD_PATTERN = string(r'(?:[^"\n]++|"[^"]*+"?+)++')
_VALID_QUOTING_PATTERN = string(r'\A(?:,(?:"(?:[^"]++|"")*+"|[^,"]*+))++\z')

_SPLIT_KEY = ["file_name", "split_start"]
_SPLIT_WINDOW = "PARTITION BY file_name, split_start"
_FILE_WINDOW = "PARTITION BY file_name ORDER BY split_start"
_LINES_PER_CHUNK = 1000


def parse_csv_texts(
    files: DataFrame, headers: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Parse the data rows of CSV files given as ``file_id``, ``file_name`` and ``csv_text``.

    ``headers`` maps each requested header to its output string column. Lines are repartitioned in
    chunks before parsing, so a single large file is processed by many tasks in parallel.
    """
    text = f"regexp_replace(csv_text, {_BOM_PATTERN}, '')"
    records_sql = f"split({text}, {_LINE_END_PATTERN})"
    if multiline:
        records_sql = f"transform(regexp_extract_all({text}, {_RECORD_PATTERN}, 0), line -> {_validate_record_sql('line')})"
    lines = files.selectExpr(
        "file_id",
        "file_name",
        f"filter({records_sql}, line -> line RLIKE {_NON_BLANK_PATTERN}) AS lines",
    )
    chunks = f"""IF(size(lines) > 1, transform(
        sequence(1, size(lines) - 1, {_LINES_PER_CHUNK}),
        row_no -> named_struct(
            'first_row', row_no, 'chunk', slice(lines, row_no + 1, {_LINES_PER_CHUNK}))), NULL)"""
    numbered = (
        lines.selectExpr(
            "*", f"{_header_positions_sql('get(lines, 0)', headers)} AS positions"
        )
        .selectExpr("* EXCEPT (lines)", f"inline({chunks})")
        .repartition("file_id", "first_row")
        .selectExpr("* EXCEPT (chunk)", "posexplode_outer(chunk) AS (place, line)")
        .selectExpr("*", "bigint(first_row + place) AS row_no")
    )
    return _extract_columns(numbered, headers)


def read_csv_path(
    spark: SparkSession, path: str, headers: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Read a CSV file or directory into the same columns as :func:`parse_csv_texts`.

    ``file_id`` numbers the non-blank files in path order. A large file is read in splits. Lines
    are numbered within each split, then offset by the row counts of the preceding splits.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    numbered = (_assemble_multiline_records if multiline else _add_line_numbers)(
        lines, headers
    )
    return _extract_columns(numbered.filter("row_no > 0"), headers)


def _add_line_numbers(lines: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    lines = lines.filter(f"line RLIKE {_NON_BLANK_PATTERN}").selectExpr(
        *_SPLIT_KEY, "place", f"{_validate_record_sql('line')} AS line"
    )
    splits = (
        aggregate(
            lines, _SPLIT_KEY, line_count="count(*)", first_line="min_by(line, place)"
        )
        .selectExpr(
            *_SPLIT_KEY,
            f"sum(line_count) OVER ({_FILE_WINDOW}) - line_count AS rows_before",
            f"first(first_line) OVER ({_FILE_WINDOW}) AS header",
        )
        .selectExpr(
            "* EXCEPT (header)",
            f"{_header_positions_sql('header', headers)} AS positions",
        )
    )
    return lines.join(_assign_file_ids(splits), _SPLIT_KEY).selectExpr(
        "*",
        f"rows_before + row_number() OVER ({_SPLIT_WINDOW} ORDER BY place) - 1 AS row_no",
    )


def _assemble_multiline_records(
    lines: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Merge lines into records, continuing a record while the file's running quote count is odd.

    A split may start inside a quoted field, so its records are counted for both quote parities.
    The per-split summaries then determine each split's starting parity and first record number.
    """
    quote_count = """regexp_count(line, '"')"""
    lines_with_parity = lines.selectExpr(
        "*",
        f"{quote_count} AS quotes",
        f"(sum({quote_count}) OVER ({_SPLIT_WINDOW} ORDER BY place) - {quote_count}) % 2 AS parity",
        f"line RLIKE {_NON_BLANK_PATTERN} AS has_text",
    )
    counts_by_parity = (
        "array(count_if(has_text AND parity = 0), count_if(has_text AND parity = 1))"
    )
    splits = (
        aggregate(
            lines_with_parity,
            _SPLIT_KEY,
            quotes="sum(quotes)",
            records=counts_by_parity,
        )
        .selectExpr(
            "*", f"int((sum(quotes) OVER ({_FILE_WINDOW}) - quotes) % 2) AS outside"
        )
        .selectExpr("*", f"sum(records[outside]) OVER ({_FILE_WINDOW}) AS rows_through")
        .filter("rows_through > 0")
        .selectExpr(
            *_SPLIT_KEY, "outside", "rows_through - records[outside] AS rows_before"
        )
    )
    running_record_count = (
        f"count_if(parity = outside) OVER ({_SPLIT_WINDOW} ORDER BY place)"
    )
    numbered = (
        lines_with_parity.join(_assign_file_ids(splits), _SPLIT_KEY)
        .filter("has_text OR parity != outside")
        .selectExpr("*", f"rows_before + {running_record_count} - 1 AS row_no")
    )
    sorted_lines = "sort_array(collect_list(struct(split_start, place, line))).line"
    merged = aggregate(
        numbered,
        ["file_id", "file_name", "row_no"],
        line=f"array_join({sorted_lines}, {string('\n')})",
    )
    records = shared(merged).selectExpr(
        "* EXCEPT (line)", f"{_validate_record_sql('line')} AS line"
    )
    header_positions = records.filter("row_no = 0").selectExpr(
        "file_id", f"{_header_positions_sql('line', headers)} AS positions"
    )
    return join_lookup_table(records, header_positions, ["file_id"])


def _assign_file_ids(splits: DataFrame) -> DataFrame:
    """Add a sequential ``file_id`` to each split. Only the small split summary is checkpointed."""
    splits = materialise(splits)
    files = with_row_numbers(splits.select("file_name").distinct(), "file_id")
    return splits.join(files, "file_name")


def _validate_record_sql(record: str) -> str:
    """Build SQL that strips a trailing CR and raises on an improperly quoted multiline record."""
    stripped = f"regexp_replace({record}, {_TRAILING_CR_PATTERN}, '')"
    is_malformed = f"contains({record}, {string('\n')}) AND NOT (',' || {stripped}) RLIKE {_VALID_QUOTING_PATTERN}"
    error = (
        f"raise_error('stray quote in ' || file_name || ' at ' || left({record}, 80))"
    )
    return f"IF({is_malformed}, {error}, {stripped})"


def _cells(line: str) -> str:
    unquoted = (
        f"""replace(regexp_replace(cell, {_QUOTED_FIELD_PATTERN}, '$1'), '""', '"')"""
    )
    quote_aware_split = f"transform(regexp_extract_all(concat(',', {line}), {_FIELD_PATTERN}), cell -> {unquoted})"
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def _header_positions_sql(header_line: str, headers: Mapping[str, str]) -> str:
    """Build SQL for the index of each requested header in the header line, or -1 if absent."""
    header_literals = ", ".join(map(string, headers))
    return f"transform(array({header_literals}), name -> int(array_position({_cells(header_line)}, name)) - 1)"


def _extract_columns(lines: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    parsed = lines.selectExpr("*", f"{_cells('line')} AS cells")
    return parsed.selectExpr(
        "file_id",
        "file_name",
        "row_no",
        *(
            f"nullif(get(cells, positions[{index}]), '') AS {column}"
            for index, column in enumerate(headers.values())
        ),
    )
