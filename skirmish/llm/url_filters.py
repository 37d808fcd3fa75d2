"""URL allowlist and blocklist filtering using hash prefix joins.

A rule consists of a host and a path. It matches URLs on that host or its subdomains whose path
starts with the rule's path. A matching rule therefore equals one of the URL's *expressions*: a host
suffix followed by a path prefix.

1. Join each host suffix, on a 4-byte hash prefix, to the path lengths of that host's rules. This
   filters out most suffixes, and the rest are expanded at those lengths only.
2. Join the expressions to the rules on a 4-byte SHA-256 prefix, then verify each candidate against
   the full digest.
3. Select the longest matching rule for each URL.

The rules table can be any size. It is broadcast when small and shuffled otherwise.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Rules applied when no rules file is provided.
DEFAULT_RULES = [
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
]
PREFIX_BYTES = 4
MAX_BROADCAST_BYTES = 32 << 20
# Per-rule overhead in a broadcast table, excluding the rule text.
BYTES_PER_RULE = 128

VERDICTS_SQL = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _digest_prefix(digest: Column) -> Column:
    return F.substring(digest, 1, PREFIX_BYTES)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's ASCII-lowercased host and its path. Both are empty if it has no '://'."""
    url_or_empty = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(url_or_empty, "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _canonicalize(host: Column, path: Column) -> tuple[Column, Column]:
    """Normalize the host and path to the form a browser would request.

    Strips user info, port and extra dots, decodes percent escapes, collapses repeated slashes and
    resolves dot segments.
    """

    def percent_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(
                segment == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
            )
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    hostname = F.regexp_replace(F.substring_index(host, "@", -1), r":\d*\s*$", "")
    clean_host = F.regexp_replace(F.lower(percent_decode(hostname)), r"[.。．｡]+", ".")
    clean_path = F.regexp_replace(
        F.concat(F.lit("/"), percent_decode(path)), r"[/\\]+", "/"
    )
    segments = F.split(
        F.regexp_replace(F.substring(clean_path, 2, 2**30), r"(^|/)\.\.?$", "$0/"), "/"
    )
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), resolve_segment
    )
    resolved_path = F.concat(F.lit("/"), F.array_join(resolved_segments, "/"))
    return F.btrim(clean_host, F.lit(". ")), F.when(
        clean_path.contains("/."), resolved_path
    ).otherwise(clean_path)


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse a ``value`` column of lines such as 'allow example.org/docs/' into a rules table.

    The result has ``host``, ``path`` and ``verdict``. The verdict defaults to block, as in standard
    domain blocklists, and a host-only rule has an empty path, which matches every path. Null lines,
    blank lines and '#' comments are skipped; a malformed line raises an error that quotes it.
    """
    line = F.regexp_replace(F.substring_index("value", "#", 1), r"^\s+|\s+$", "")
    pattern = rf"^(?:({ALLOW}|{BLOCK})\s+)?(?:\*?\.)?([^/\s]+)(\S*)$"
    verdict, host, path = (
        F.regexp_extract(line, pattern, group) for group in (1, 2, 3)
    )
    parse_error = F.raise_error(F.concat(F.lit("Not a URL rule: "), F.col("value")))
    return lines.filter(line != "").select(
        F.when(line.rlike(pattern), host).otherwise(parse_error).alias("host"),
        path.alias("path"),
        F.when(verdict == ALLOW, ALLOW).otherwise(BLOCK).alias("verdict"),
    )


def _best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best rule as ``winner`` for each ``url`` that matches in raw or canonical form."""
    unique_rules = (
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
        .withColumn("rule", F.concat("host", "path"))
    )
    estimated_bytes, max_labels = unique_rules.agg(
        F.sum(F.octet_length("rule") + BYTES_PER_RULE),
        F.max(F.size(F.split("host", r"\."))),
    ).first()
    hint = "broadcast" if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES else "rebalance"
    path_lengths = unique_rules.groupBy(
        _digest_prefix(_digest(F.col("host"))).alias("host_prefix")
    ).agg(F.collect_set(F.length("path")).alias("lengths"))
    hashed_rules = unique_rules.withColumn(
        "rule_digest", _digest(F.col("rule"))
    ).select(
        _digest_prefix(F.col("rule_digest")).alias("prefix"),
        "rule_digest",
        "rule",
        "blocks",
    )

    host, path = parse_host_and_path(F.col("url"))
    forms = F.array(
        *[
            F.struct(form[0].alias("host"), form[1].alias("path"))
            for form in [
                (F.col("host"), F.col("path")),
                _canonicalize(F.col("host"), F.col("path")),
            ]
        ]
    )
    # No rule has more than ``max_labels`` domain labels, so longer suffixes cannot match.
    suffixes = F.transform(
        F.sequence(F.lit(1), F.lit(max_labels or 1)),
        lambda n_labels: F.call_function(
            "substring_index", F.col("form.host"), F.lit("."), -n_labels
        ),
    )
    precedence = F.struct(
        (F.col("form_no") == 0).alias("as_written"),
        F.length("rule").alias("length"),
        F.length("suffix").alias("host_length"),
        "rule",
        "blocks",
    )
    return (
        urls.select("url", host.alias("host"), path.alias("path"))
        .select("url", F.posexplode(F.array_distinct(forms)).alias("form_no", "form"))
        .withColumn("suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn("host_prefix", _digest_prefix(_digest(F.col("suffix"))))
        .join(path_lengths.hint(hint), "host_prefix")
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.length("form.path"))
        .withColumn(
            "digest", _digest(F.concat("suffix", F.left("form.path", "length")))
        )
        .select(
            "url",
            "form_no",
            "suffix",
            "digest",
            _digest_prefix(F.col("digest")).alias("prefix"),
        )
        .join(hashed_rules.hint(hint), "prefix")
        .filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("url")
        .agg(F.max(precedence).alias("winner"))
    )


def _with_verdicts(rows: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """Add ``winner`` and ``verdict`` columns, looking up each distinct ``url`` once."""
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be '{ALLOW}' or '{BLOCK}'")
    best_matches = _best_matching_rules(rows.select("url").distinct(), rules)
    is_blocked = F.coalesce("winner.blocks", F.lit(default == BLOCK))
    return rows.join(best_matches.hint("rebalance"), "url", "left").withColumn(
        "verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW)
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Evaluate each page's URL against the rules, returning one row per page.

    The result has ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``canonical_rule``.

    ``rules`` has ``host``, ``path`` (empty or starting with '/') and ``verdict``. ``rule`` is the
    longest match for the raw URL; ties go to the longer host, and a rule listed with both verdicts
    blocks. If none matches, the verdict comes from ``canonical_rule``, the match after removing the
    port and user info and decoding escapes, and otherwise falls back to ``default``.

    A null or empty URL, or one without '://', has an empty host and path and no rule. URLs are not
    truncated. Null ids and duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows. Rules without a host or a verdict are ignored; with no rules, every page gets
    ``default``.
    """
    host, path = parse_host_and_path(F.col("url"))
    best_match = F.col("winner")
    return _with_verdicts(pages.select("page_id", "url"), rules, default).select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        F.when(best_match["as_written"], best_match["rule"]).alias("rule"),
        "verdict",
        F.when(~best_match["as_written"], best_match["rule"]).alias("canonical_rule"),
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows that ``evaluate_urls`` allows, preserving all columns and duplicates."""
    rows = pages.select("url", F.struct("*").alias("row"))
    return (
        _with_verdicts(rows, rules, default)
        .filter(F.col("verdict") == ALLOW)
        .select("row.*")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Evaluate each page's URL against a rules text file, or ``DEFAULT_RULES`` if none is given."""
    if rules_path:
        lines = spark.read.text(rules_path)
    else:
        lines = spark.range(1, numPartitions=1).select(
            F.explode(F.lit(DEFAULT_RULES)).alias("value")
        )
    return evaluate_urls(
        spark.read.parquet(f"{data_dir}/pages.parquet"), parse_rules(lines)
    )
