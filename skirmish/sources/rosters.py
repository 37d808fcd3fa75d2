"""Validate, load, filter and merge rosters delivered as Latin-1 CSV files.

Headers vary in column order, padding and spelling, so each file must be parsed with its own
header, which Spark's CSV source cannot do. Files are therefore stored as table rows, with the
content in ``file_bytes``, and parsed into records and cells without a shuffle. A file too large
for one row is first split into chunks on record boundaries, which are then parsed the same way.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skirmish.functions.combat import (
    DEFAULT_LEVEL,
    STATS,
    TypeChart,
    example_damage,
    fighter_struct,
)
from skirmish.functions.text import lookup_name, normalize_moves, strip
from skirmish.operators.cleaning import (
    ROSTER_COLUMNS,
    clean_creatures,
    deduplicate_by_species,
)
from skirmish.operators.ordering import number_rows
from skirmish.sources.catalog import resolve_species_allow_lists
from skirmish.sources.storage import (
    current_revision_path,
    ensure_checkpoint_dir,
    new_run_dir,
    next_revision_path,
    publishing,
)

log = logging.getLogger(__name__)

LATIN_1 = "ISO-8859-1"

# Maps each required CSV header to its output column name and data type.
ROSTER_HEADERS = {
    "Index": ("entry_no", "long"),
    "Species": ("species", "string"),
    "Type1": ("type1", "string"),
    "Type2": ("type2", "string"),
    "Ability1": ("ability1", "string"),
    "Ability2": ("ability2", "string"),
    "Ability3": ("ability3", "string"),
    "level": ("creature_level", "double"),
    "base_experience": ("base_experience", "double"),
    "HP": ("hp", "double"),
    "Attack": ("attack", "double"),
    "Defence": ("defence", "double"),
    "Sp.Attack": ("sp_attack", "double"),
    "Sp.Defence": ("sp_defence", "double"),
    "Speed": ("speed", "double"),
    "Total": ("stat_total", "double"),
    "Weight": ("weight", "double"),
    "Height": ("height", "double"),
    "Seed Type": ("seed_type", "string"),
    "Egg Type1": ("egg_type1", "string"),
    "Egg Type2": ("egg_type2", "string"),
    "Moves": ("moves", "string"),
}
TYPE2_MISSPELLED = "Tyep2"

# Placeholders that spreadsheets and pandas write for missing values.
NULL_MARKERS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# A cell may start with a quoted section, which can contain commas, newlines and doubled quotes.
# Possessive quantifiers prevent backtracking regardless of cell length.
CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){CELL_PATTERN}(?:,{CELL_PATTERN})*+"
CLOSED_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'
UNCLOSED_QUOTE_PATTERN = rf'\A(?:{CLOSED_CELL_PATTERN}[,\r\n])*+"(?:[^"]++|"")*+\z'
DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)\z"
INTEGER_PATTERN = r"\A([+-]?\d+)(\.0*)?\z"

LINES_PER_PIECE = 2000
RECORDS_PER_OUTPUT_FILE = 1_000_000
# Target number of attackers per salt bucket, within each file and type, for the opponent join.
ATTACKERS_PER_GROUP = 256


def _parse_cells(record: Column) -> Column:
    """Split a CSV record into an array of unquoted cells."""

    def unquote(cell: Column) -> Column:
        content = F.substr(cell, F.lit(2), F.length(cell) - 2)
        is_quoted = cell.startswith('"') & cell.endswith('"')
        return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
            cell
        )

    cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({CELL_PATTERN})"), 1
    )
    return F.transform(cells, unquote)


def _with_headers(files: DataFrame) -> DataFrame:
    """Add the raw and normalized headers parsed from ``text`` and check for missing headers."""
    first_record = F.regexp_substr("text", F.lit(RECORD_PATTERN))
    normalized_header = F.transform(
        F.transform("raw_header", strip),
        lambda name: F.when(name == TYPE2_MISSPELLED, "Type2").otherwise(name),
    )
    return (
        files.withColumn(
            "raw_header", F.coalesce(_parse_cells(first_record), F.array())
        )
        .withColumn("header", normalized_header)
        .withColumn(
            "missing_headers", F.array_except(F.lit(list(ROSTER_HEADERS)), "header")
        )
        .withColumn("is_accepted", F.size("missing_headers") == 0)
    )


def read_headers(files: DataFrame) -> DataFrame:
    """Decode each file's bytes as Latin-1, then parse and validate its header."""
    decoded = {"text": F.decode("file_bytes", LATIN_1), "records_before": F.lit(0)}
    return _with_headers(files.withColumns(decoded))


def read_large_files(
    spark: SparkSession, csv_path: str, encoding: str = LATIN_1
) -> DataFrame:
    """Read files of any size like ``read_headers``, with one row per chunk and its file's header.

    Lines are read in parallel and grouped into blocks. Quoted cells can contain newlines, so each
    block's final quote state is computed for both initial states: outside and inside quotes. A
    prefix scan over these results, one row per block, finds the blocks that start on a record
    boundary. Every other block is merged into the preceding one.
    """
    ensure_checkpoint_dir(spark)
    line_id = F.col("serial")
    # Vary the block size; otherwise a file of two-line records could straddle every boundary.
    bucket = F.call_function("div", line_id, F.lit(LINES_PER_PIECE))
    is_past_boundary = line_id % LINES_PER_PIECE >= F.pmod(
        F.hash(bucket), F.lit(LINES_PER_PIECE)
    )
    line = F.decode(F.col("value").cast("binary"), encoding).alias("line")
    blocks = (
        spark.read.text(csv_path, lineSep="\n")
        .select("_metadata.*", line, F.monotonically_increasing_id().alias("serial"))
        .withColumn(
            "block", F.struct("file_block_start", bucket + is_past_boundary.cast("int"))
        )
        .withColumnRenamed("file_modification_time", "sent_at")
        .groupBy("file_path", "file_name", "sent_at", "block")
        .agg(F.sort_array(F.collect_list(F.struct(line_id, "line"))).alias("lines"))
        .withColumn("text", F.array_join("lines.line", "\n"))
        .drop("lines")
        .checkpoint()
    )

    # A block either sets the quote state regardless of the prior state, preserves it or toggles it.
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flips = F.col("flips")
    preceding = (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_reset = F.last(
        F.when(opens == stays_open, opens.cast("int") + flips), ignorenulls=True
    )
    is_record_start = (F.zeroifnull(last_reset.over(preceding)) + flips) % 2 == 0
    chunk_id = F.coalesce("first_block", F.max("first_block").over(preceding))
    block_to_chunk = (
        blocks.withColumn("opens", F.col("text").rlike(UNCLOSED_QUOTE_PATTERN))
        .withColumn(
            "stays_open", F.concat(F.lit('"\n'), "text").rlike(UNCLOSED_QUOTE_PATTERN)
        )
        .withColumn("flips", F.count_if(opens & ~stays_open).over(preceding))
        .withColumn("first_block", F.when(is_record_start, F.col("block")))
        .select("file_path", "block", chunk_id.alias("piece"))
    )
    chunks = (
        blocks.join(block_to_chunk, ["file_path", "block"])
        .groupBy("file_path", "file_name", "sent_at", "piece")
        .agg(F.sort_array(F.collect_list(F.struct("block", "text"))).alias("blocks"))
        .withColumns(
            {"block": F.col("piece"), "text": F.array_join("blocks.text", "\n")}
        )
        .withColumn("record_count", F.regexp_count("text", F.lit(RECORD_PATTERN)))
        .drop("piece", "blocks")
        .checkpoint()
        .where(F.col("record_count") > 0)
    )

    files, _ = number_rows(
        chunks.groupBy("file_path").agg(
            F.min_by(F.regexp_substr("text", F.lit(RECORD_PATTERN)), "block").alias(
                "header_record"
            )
        ),
        "file_path",
    )
    # The offset is null for a file's first chunk, which already contains the header.
    offsets = chunks.select(
        "file_path", "block", F.sum("record_count").over(preceding).alias("seen")
    )
    header_prefix = F.when(F.isnotnull("seen"), F.col("header_record"))
    return _with_headers(
        chunks.join(offsets.join(files, "file_path"), ["file_path", "block"]).select(
            (F.col("position") + 1).alias("file_id"),
            "file_name",
            "sent_at",
            F.concat_ws("\n", header_prefix, "text").alias("text"),
            F.zeroifnull(F.col("seen") - 1).alias("records_before"),
        )
    )


def read_records(files_with_headers: DataFrame) -> DataFrame:
    """Return one row per data record, numbered from 1, skipping the header and empty lines."""
    # Parse cells before the explode; otherwise every filter on them would parse them again.
    records = F.transform(
        F.regexp_extract_all("text", F.lit(RECORD_PATTERN), 0),
        lambda record, index: F.struct(
            index.alias("record_no"),
            record.alias("record"),
            _parse_cells(record).alias("cells"),
        ),
    )
    file_columns = ["file_id", "sent_at", "raw_header", "header", "records_before"]
    return (
        files_with_headers.select(*file_columns, F.inline(records))
        .where(F.col("record_no") > 0)
        .withColumn("record_no", F.col("records_before") + F.col("record_no"))
        .withColumn("is_too_long", F.size("cells") > F.size("header"))
    )


def _get_cell_by_header(
    header_name: Column | str, header_col: str = "header"
) -> Column:
    """Return the cell for a header name, or null if the cell is absent or a null marker."""
    cell = F.get("cells", F.array_position(header_col, header_name).cast("int") - 1)
    return F.when(~cell.isin(NULL_MARKERS), cell)


def parse_records(records: DataFrame) -> DataFrame:
    """Cast and clean all records. Those with too many cells keep their raw text in ``overlong``.

    Invalid numbers are treated as missing. Files without a level header get the default level.
    """
    columns = {}
    for index, (name, data_type) in enumerate(ROSTER_HEADERS.values()):
        cell = F.col("roster_cells")[index]
        if data_type == "double":
            cell = F.regexp_extract(strip(cell), DECIMAL_PATTERN, 0)
        elif data_type == "long":
            cell = F.regexp_extract(strip(cell), INTEGER_PATTERN, 1)
        columns[name] = cell.try_cast(data_type)
    explicit_level = F.when(
        F.array_contains("header", "level"), columns["creature_level"]
    )
    columns["creature_level"] = explicit_level.otherwise(DEFAULT_LEVEL)

    ordered_cells = F.transform(
        F.lit(list(ROSTER_HEADERS)), lambda name: _get_cell_by_header(name)
    )
    typed = records.withColumn("roster_cells", ordered_cells).select(
        "file_id",
        "sent_at",
        "record_no",
        *[column.alias(name) for name, column in columns.items()],
        F.when(F.col("is_too_long"), F.col("record")).alias("overlong"),
    )
    return clean_creatures(typed)


def clean_records(records: DataFrame) -> DataFrame:
    """Cast and clean records, dropping those with more cells than their header."""
    return parse_records(records.where(~F.col("is_too_long"))).drop("overlong")


def _to_creatures_table(
    files_with_headers: DataFrame, league_id: Column, *order: str
) -> DataFrame:
    """Return cleaned records from accepted files, with creature_id assigned by ``order``."""
    records = clean_records(
        read_records(files_with_headers.where(F.col("is_accepted")))
    )
    numbered, _ = number_rows(records, *order)
    return numbered.select(
        (F.col("position") + 1).alias("creature_id"),
        league_id.alias("league_id"),
        *ROSTER_COLUMNS,
    )


def load_large_roster(
    spark: SparkSession, csv_path: str, encoding: str = LATIN_1
) -> DataFrame:
    """Load CSV files of any size, in path order, into a cleaned single-league creatures table.

    Uses the same parsing and rejection rules for files and records as ``roster_csv_ingest``.
    """
    chunks = read_large_files(spark, csv_path, encoding)
    rejected_count = (
        chunks.where(~F.col("is_accepted")).select("file_id").distinct().count()
    )
    if rejected_count:
        log.warning("%d files of %s lack required headers", rejected_count, csv_path)
    return _to_creatures_table(chunks, F.lit(1).cast("long"), "file_id", "record_no")


def roster_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header and report missing and extra columns."""
    files = read_headers(spark.read.parquet(f"{data_dir}/roster_files.parquet"))

    return files.select(
        "file_id",
        F.size("header").alias("header_count"),
        F.exists("raw_header", lambda name: strip(name) == TYPE2_MISSPELLED).alias(
            "had_typo"
        ),
        "missing_headers",
        F.filter("header", lambda name: ~name.isin(*ROSTER_HEADERS)).alias(
            "extra_headers"
        ),
        "is_accepted",
    )


def roster_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all roster files into the typed, cleaned ``roster_records`` table and return it.

    Files that lack a required header are listed in ``rejected_files``. Records with more cells
    than their header are written to ``quarantined_records``.
    """
    output_dir = output_dir or new_run_dir(spark, "roster_csv_ingest")
    files = read_headers(spark.read.parquet(f"{data_dir}/roster_files.parquet"))

    rejected = files.where(~F.col("is_accepted")).select(
        "file_id", "file_name", "missing_headers"
    )
    rejected.write.parquet(f"{output_dir}/rejected_files")

    records = parse_records(read_records(files.where(F.col("is_accepted")))).persist()
    is_valid = F.isnull("overlong")
    records.where(is_valid).drop("sent_at", "overlong").write.parquet(
        f"{output_dir}/roster_records"
    )
    raw_record = F.col("overlong").alias("record")
    quarantined = records.where(~is_valid).select("file_id", "record_no", raw_record)
    quarantined.write.parquet(f"{output_dir}/quarantined_records")
    records.unpersist()

    log.info(
        "Rejected %d files and quarantined %d records; see %s",
        spark.read.parquet(f"{output_dir}/rejected_files").count(),
        spark.read.parquet(f"{output_dir}/quarantined_records").count(),
        output_dir,
    )
    return spark.read.parquet(f"{output_dir}/roster_records")


def roster_creature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the roster files to a creatures table that all other jobs can consume.

    Each file is one league, and creature_id is assigned in the order the records were sent.
    """
    files = read_headers(spark.read.parquet(f"{data_dir}/roster_files.parquet"))
    return _to_creatures_table(
        files, F.col("file_id"), "sent_at", "file_id", "record_no"
    )


def roster_bad_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``roster_problems``: the records and cells that ingestion would drop or set to null."""
    output_dir = output_dir or new_run_dir(spark, "roster_bad_cells")
    files = read_headers(spark.read.parquet(f"{data_dir}/roster_files.parquet"))
    records = read_records(files.where(F.col("is_accepted")))

    def check_numeric_cell(header_name: Column) -> Column:
        cell = _get_cell_by_header(header_name)
        is_invalid = ~F.col("is_too_long") & ~strip(cell).rlike(DECIMAL_PATTERN)
        return F.struct(
            header_name.alias("header_name"),
            F.when(is_invalid, "not_a_number").alias("problem"),
            cell.alias("cell_text"),
        )

    length_error = F.when(F.col("is_too_long"), "too_many_cells").when(
        F.size("cells") < F.size("header"), "too_few_cells"
    )
    length_check = F.struct(
        F.lit("").alias("header_name"),
        length_error.alias("problem"),
        F.lit(None).cast("string").alias("cell_text"),
    )
    numeric = [
        name for name, (_, data_type) in ROSTER_HEADERS.items() if data_type != "string"
    ]
    checks = F.concat(
        F.array(length_check), F.transform(F.lit(numeric), check_numeric_cell)
    )
    (
        records.select("file_id", "record_no", F.inline(checks))
        .where(F.isnotnull("problem"))
        .write.parquet(f"{output_dir}/roster_problems")
    )
    return spark.read.parquet(f"{output_dir}/roster_problems")


def _format_csv_record(cells: Column) -> Column:
    """Serialize an array of cells as a CSV record, quoting where needed."""

    def quote(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(r'[",\r\n]'), quoted).otherwise(cell)

    return F.array_join(F.transform(cells, quote), ",")


def filter_csv_moves(
    files_with_headers: DataFrame, responses: DataFrame, output_dir: str
) -> DataFrame:
    """Write the rosters as CSV with ``filtered_moves``, the listed moves allowed for the species.

    Only the exact headers Species and Moves are required; files without them are listed in
    ``skipped_files``. Moves are compared with spaces removed, so unlike in ``legal_move_filter``,
    'Calm Mind' does not match 'calm-mind'.

    ``filtered_rosters`` gets one directory of UTF-8 CSV per distinct header, since Spark's CSV
    sink supports only a single header. The output columns are file_id, record_no, every input
    column unchanged, and filtered_moves.
    """
    spark = files_with_headers.sparkSession
    ensure_checkpoint_dir(spark)
    missing_headers = F.array_except(F.lit(["Species", "Moves"]), "raw_header")
    files = files_with_headers.withColumn("missing_headers", missing_headers)

    is_valid = F.size("missing_headers") == 0
    skipped = (
        files.where(~is_valid)
        .select("file_id", "file_name", "missing_headers")
        .distinct()
    )
    skipped.write.parquet(f"{output_dir}/skipped_files")
    log.info(
        "Skipped %d files without Species or Moves",
        spark.read.parquet(f"{output_dir}/skipped_files").count(),
    )

    allow_lists = (
        resolve_species_allow_lists(responses)
        .select(F.col("species").alias("name"), "allowed_moves")
        .hint("rebalance")  # Lets AQE split join partitions skewed by a common species
    )
    legal_moves = F.filter(
        F.split(normalize_moves("moves"), ","),
        lambda move: F.array_contains("allowed_moves", move),
    )
    result_columns = ["file_id", "record_no", "species", "moves", "filtered_moves"]
    filtered = (
        read_records(files.where(is_valid))
        .where(~F.col("is_too_long"))
        .withColumn("species", _get_cell_by_header("Species", "raw_header"))
        .withColumn("moves", _get_cell_by_header("Moves", "raw_header"))
        .withColumn("name", lookup_name("species"))
        .join(allow_lists, "name", "left")
        .withColumn("filtered_moves", F.concat_ws(", ", legal_moves))
        .select(*result_columns, "raw_header", "cells")
        .checkpoint()
    )

    header = F.concat(
        F.lit(["file_id", "record_no"]), "raw_header", F.lit(["filtered_moves"])
    )
    cells = F.concat(
        F.array("file_id", "record_no").cast("array<string>"),
        "cells",
        F.array_repeat(F.lit(""), F.size("raw_header") - F.size("cells")),
        F.array("filtered_moves"),
    )
    part_count = filtered.count() // RECORDS_PER_OUTPUT_FILE + 1
    chunk_hash = F.xxhash64(
        "file_id", F.floor(F.col("record_no") / RECORDS_PER_OUTPUT_FILE)
    )
    output_file_window = Window.partitionBy("layout", "part").orderBy(
        "file_id", "record_no"
    )
    header_line = F.when(
        F.row_number().over(output_file_window) == 1, _format_csv_record(header)
    )
    (
        filtered.withColumn("layout", F.md5(_format_csv_record(F.col("raw_header"))))
        .withColumn("part", F.pmod(chunk_hash, F.lit(part_count)))
        .withColumn("lines", F.concat_ws("\n", header_line, _format_csv_record(cells)))
        .sortWithinPartitions("layout", "part", "file_id", "record_no")
        .select("layout", "part", "lines")
        .write.partitionBy("layout", "part")
        .text(f"{output_dir}/filtered_rosters")
    )
    return filtered.select(result_columns)


def roster_csv_move_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``filter_csv_moves`` on the roster files and return each record's filtered moves."""
    output_dir = output_dir or new_run_dir(spark, "roster_csv_move_filter")
    files = read_headers(spark.read.parquet(f"{data_dir}/roster_files.parquet"))
    responses = spark.read.parquet(f"{data_dir}/species_responses.parquet")
    return filter_csv_moves(files, responses, output_dir)


def roster_damage_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each file's records by the mean damage that their example move deals to the others.

    Only Species, Type1, Attack and Defence are required; files without them are listed in
    ``skipped_files``. Records with zero or null defence count as attackers but not as opponents.
    For a given attacking type, opponents differ only in defence and type effectiveness, so they are
    pre-aggregated on those values and the damage is weighted by each group's count.
    """
    output_dir = output_dir or new_run_dir(spark, "roster_damage_ranking")
    ensure_checkpoint_dir(spark)
    chart = TypeChart(spark.read.parquet(f"{data_dir}/type_chart.parquet"))
    required_headers = F.lit(["Species", "Type1", "Attack", "Defence"])
    files = read_headers(
        spark.read.parquet(f"{data_dir}/roster_files.parquet")
    ).withColumn("missing_headers", F.array_except(required_headers, "header"))

    is_valid = F.size("missing_headers") == 0
    skipped = files.where(~is_valid).select("file_id", "file_name", "missing_headers")
    skipped.write.parquet(f"{output_dir}/skipped_files")
    log.info(
        "Skipped %d files that lack a needed header",
        spark.read.parquet(f"{output_dir}/skipped_files").count(),
    )

    fighter = F.col("own")
    opponent = F.col("opponent")
    records = (
        clean_records(read_records(files.where(is_valid)))
        .withColumn("creature_id", F.col("record_no"))
        .select("file_id", "record_no", fighter_struct("creature_level").alias("own"))
        .withColumn("type_code", chart.code(fighter["type1"]))
        .checkpoint()
    )
    attack_types = records.groupBy("file_id", "type_code").agg(
        F.min(fighter["type1"]).alias("move_type"),
        F.ceil(F.count("*") / ATTACKERS_PER_GROUP).alias("groups"),
    )
    effectiveness = chart.effectiveness(F.col("move_type"), fighter)
    opponent_profiles = (
        records.where(fighter["defence"] != 0)
        .drop("type_code")
        .join(attack_types, "file_id")
        .withColumn("effectiveness", effectiveness)
        .groupBy("file_id", "type_code", "groups", "effectiveness", fighter["defence"])
        .agg(F.min(fighter).alias("opponent"), F.count("*").alias("size"))
        .withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
        .drop("groups")
    )

    # Exclude each record from its own opponent count.
    is_same_effectiveness = F.col("effectiveness") == effectiveness
    is_own_profile = is_same_effectiveness & (opponent["defence"] == fighter["defence"])
    weight = F.col("met")
    join_keys = ["file_id", "type_code", "group"]
    rank_window = Window.partitionBy("file_id").orderBy(
        F.desc("mean_damage"), "record_no"
    )
    return (
        records.join(attack_types.hint("rebalance"), ["file_id", "type_code"])
        .withColumn("group", F.pmod(F.xxhash64("record_no"), F.col("groups")))
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *join_keys)
        .join(opponent_profiles.hint("merge"), join_keys, "left")
        .withColumn("met", F.zeroifnull(F.col("size") - is_own_profile.cast("int")))
        .withColumn(
            "damage",
            F.when(weight > 0, example_damage(chart, fighter, opponent).cast("double")),
        )
        .groupBy("file_id", "record_no", "own.species", "own.creature_level")
        .agg(
            F.sum(weight).alias("opponent_count"),
            F.try_divide(F.sum(weight * F.col("damage")), F.sum(weight)).alias(
                "mean_damage"
            ),
        )
        .withColumn("rank", F.row_number().over(rank_window))
    )


def species_table_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge roster files into the stored ``species_table``, keeping the first row per species.

    The table is initialized from the creatures table. Each revision is published together with the
    ids of the files it includes, so reruns never count a file twice.
    """
    output_dir = output_dir or new_run_dir(spark, "species_table_merge")
    table_dir = f"{output_dir}/species_table"
    files = spark.read.parquet(f"{data_dir}/roster_files.parquet")

    if current_revision_path(spark, table_dir) is None:
        creatures = clean_creatures(spark.read.parquet(f"{data_dir}/creatures.parquet"))
        initial_table = deduplicate_by_species(creatures).select(
            "species",
            F.lit(None).cast("long").alias("file_id"),
            "type1",
            "type2",
            *[F.col(stat).cast("double") for stat in STATS],
            F.lit(0).cast("long").alias("record_count"),
        )
        with publishing(spark, next_revision_path(spark, table_dir)) as staging:
            initial_table.write.parquet(f"{staging}/species")
            files.select("file_id").where(F.lit(False)).write.parquet(
                f"{staging}/merged_files"
            )

    previous_revision = current_revision_path(spark, table_dir)
    existing = spark.read.parquet(f"{previous_revision}/species")
    merged_files = spark.read.parquet(f"{previous_revision}/merged_files")
    new_files = files.join(merged_files, "file_id", "left_anti")

    attributes = F.struct("file_id", "type1", "type2", *STATS)
    incoming = (
        clean_records(read_records(read_headers(new_files).where(F.col("is_accepted"))))
        .groupBy("species")
        .agg(
            F.min_by(attributes, F.struct("sent_at", "file_id", "record_no")).alias(
                "first_sent"
            ),
            F.count("*").alias("sent_count"),
        )
    )
    record_count = F.zeroifnull("record_count") + F.zeroifnull("sent_count")
    merged = (
        existing.select("species", attributes.alias("known"), "record_count")
        .join(incoming, "species", "full")
        .withColumn("traits", F.coalesce("known", "first_sent"))
        .select("species", "traits.*", record_count.alias("record_count"))
    )

    new_revision = next_revision_path(spark, table_dir)
    with publishing(spark, new_revision) as staging:
        merged.write.parquet(f"{staging}/species")
        merged_files.union(new_files.select("file_id")).write.parquet(
            f"{staging}/merged_files"
        )
    return spark.read.parquet(f"{new_revision}/species")
