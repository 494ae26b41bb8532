"""URL filtering by pattern rules, in DataFrame operations only.

A rule is a verdict and a pattern in the widespread syntax of filter lists:

* ``*`` stands for any characters, ``^`` for one separator or the end;
* a leading ``||`` ties the pattern to the start of the host or of one of its
  parent domains, a leading ``|`` to the start of the address, a trailing ``|`` to its end.

Each rule is filed under the rarest of the words that any address it fits
must hold.  The words of an address fetch the rules filed under them, and only these
run their regular expression.  So the work follows the number of likely rules, not of all rules.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

RULE_SCHEMA = "priority int, verdict string, pattern string"
# Sites as host and path.  They come before all other patterns.
SITE_RULES = [
    (1, "block", "||net/"),
    (1, "allow", "||example.net/en/"),
    (1, "block", "||example.com/de/"),
    (1, "allow", "||org/fr/"),
]
# Addresses that hold no prose worth reading: link farms, shops for pills and bets, accounts, files.
PAGE_RULES = [
    (0, "block", pattern) for pattern in [
        "||spam-farm.", "-pills.", "||casino.", "-casino.", ".casino^", "||ads.", "||adserver.", "/wp-login.php",
        "/wp-admin/", "/login^", "/signin^", "/register^", "/cart^", "/checkout^", ".jpg^", ".png^", ".gif^", ".mp4^",
        ".zip^", ".exe^"]
]
#: Rule lists up to this many characters are sent to every task; longer ones are joined by a shuffle.
BROADCAST_CHARS = 8 << 20

_WORD = "[A-Za-z0-9]+"
_SEPARATOR = "(?:[^A-Za-z0-9_.%-]|(?!.))"


def rule_table(spark, rules: list[tuple[int, str, str]]) -> DataFrame:
    """A DataFrame of ``(priority, verdict, pattern)`` rules."""
    rows = F.array(*[F.struct(*map(F.lit, r)) for r in rules])
    return spark.range(1).select(F.inline(rows.cast(f"array<struct<{RULE_SCHEMA.replace(' ', ':')}>>"
                                                    .replace(",:", ","))))


def host_of(rest: Column) -> Column:
    """Host at the start of an address without its scheme; only A-Z are lower-cased."""
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def _compiled(rules: DataFrame) -> DataFrame:
    """Add ``regex`` and ``words`` (those that every fitting address holds as whole words) to each distinct rule."""
    anchors = r"^\|\|?|\|$"
    # A star at an end says nothing, and would make the search slow on long addresses.
    pattern = F.regexp_replace("pattern", r"^\|{0,2}\*+|\*+\|?$", "")
    tied, ended = pattern.startswith("|"), pattern.endswith("|")
    body = F.regexp_replace(pattern, anchors, "")
    literal = F.regexp_replace(body, r"[\\.+?$(){}\[\]|]", r"\\$0")
    inner = F.replace(F.replace(literal, F.lit("*"), F.lit(".*")), F.lit("^"), F.lit(_SEPARATOR))
    start = F.when(pattern.startswith("||"), r"(?s)^(?:[^/?#]*\.)?").when(tied, "(?s)^").otherwise("(?s)")
    # A star marks the open ends, since the words there may go on in the address.
    edges = F.concat(F.when(tied, "^").otherwise("*"), body, F.when(ended, "^").otherwise("*"))
    words = F.regexp_extract_all(edges, F.lit(rf"(?<![A-Za-z0-9*]){_WORD}(?![A-Za-z0-9*])"), F.lit(0))
    return (rules.where(F.length(F.regexp_replace("pattern", anchors, "")) > 0)
            .select("priority", "verdict", "pattern").distinct()
            .withColumn("regex", F.concat(start, inner, F.when(ended, r"\z").otherwise("")))
            .withColumn("words", words))


def _filed(rules: DataFrame, words: DataFrame, small: bool) -> DataFrame:
    """Each rule with ``word``: the one of its words that is rarest in ``words``, or an empty one if it has none."""
    own = rules.withColumn("word", F.explode_outer("words")).drop("words")
    listed = own.select("word").distinct()
    counts = words.join(F.broadcast(listed) if small else listed, "word", "left_semi").groupBy("word").count()
    return (own.join(counts, "word", "left").groupBy("priority", "verdict", "pattern", "regex")
            .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), F.coalesce("word", F.lit("")).alias("word"))).alias("w"))
            .select("priority", "verdict", "pattern", "regex", "w.word"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               broadcast_chars: int = BROADCAST_CHARS) -> DataFrame:
    """``page_id, url, host, path, priority, pattern, verdict`` of every row of ``pages`` (``page_id``, ``url``).

    Of the rules that fit an address, the highest ``priority`` decides, then the longest
    pattern, then ``block`` before ``allow``.  Without one, ``pattern`` is null and the verdict is ``default``.
    Addresses are compared with the host in lower case and all else as written.  A null
    address, or one without ``://``, has an empty host and path, and no rule for a site fits it.
    Repeated rows keep their own rows, null ids are kept, other columns are left out.
    Rules without a pattern are ignored.
    """
    at = F.locate("://", F.col("url"))
    rest = F.when(at > 0, F.substring("url", at + 3, F.length("url"))).otherwise("")
    split = (pages.select("page_id", "url", rest.alias("_rest")).withColumn("host", host_of(F.col("_rest")))
             .withColumn("_tail", F.substring("_rest", F.length("host") + 1, F.length("_rest")))
             .select("page_id", "url", "host", F.regexp_extract("_tail", "^[^?#]*", 0).alias("path"),
                     F.concat("host", "_tail").alias("_address")))
    words = F.array_distinct(F.regexp_extract_all("_address", F.lit(_WORD), F.lit(0)))
    compiled = _compiled(rules)
    small = (compiled.agg(F.sum(F.length("regex") + F.length("pattern"))).first()[0] or 0) <= broadcast_chars
    filed = _filed(compiled, split.select(F.explode(words).alias("word")), small)
    # The empty word carries each row on, and fetches the rules that have no word.  In the
    # shuffled join it is a hot key of the left side, which adaptive execution splits.
    asked = (split.withColumn("_row", F.monotonically_increasing_id())
             .withColumn("word", F.explode(F.concat(F.array(F.lit("")), words)))
             .join(F.broadcast(filed) if small else filed, "word", "left"))
    hit = F.when(F.regexp_like("_address", F.col("regex")),
                 F.struct("priority", F.length("pattern").alias("length"), "verdict", "pattern"))
    return (asked.withColumn("_hit", hit).where("_hit IS NOT NULL OR word = ''")
            .groupBy("_row", "page_id", "url", "host", "path").agg(F.max("_hit").alias("_hit"))
            .select("page_id", "url", "host", "path", "_hit.priority", "_hit.pattern",
                    F.coalesce("_hit.verdict", F.lit(default)).alias("verdict")))


def filter_pages(spark, folder: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every address in the table ``pages``."""
    judged = judge_urls(read_table(spark, folder, "pages"), rule_table(spark, SITE_RULES + PAGE_RULES))
    site = F.when(F.col("priority") == 1, F.substring("pattern", 3, 1 << 20))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict", "pattern")
