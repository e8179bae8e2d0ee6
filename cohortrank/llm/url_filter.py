"""Allow and block rules for page addresses: a blocked Bloom filter in front of an exact join.

A rule is a host with the start of a path; it fits its host and all subdomains, and the
longest rule that fits decides. Every address has a few keys, one for each of its parent
hosts and each length of a listed path. The filter drops nearly all keys that are on no list;
the rest are joined with the rules, which removes the filter's false positives. An address
that no rule fits is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortrank.plans.common import read_table

#: Words of 64 bits in the filter, 8 MB at most; a longer list only gives more false positives.
MOST_BLOCKS = 1 << 20
KEYS_PER_BLOCK = 4
BITS_PER_KEY = 4

#: Sites of the crawl by domain and language section.
SECTION_RULES = """
    select * from values
        ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    as rules(host, path, verdict)
"""


def host(url: Column) -> Column:
    """The host in lower case (A to Z only), or empty text where the address is null or has no ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column) -> Column:
    """The bits of a key, all within one 64-bit word."""
    spread = F.xxhash64(key, F.lit(1))
    word = F.lit(0).cast("bigint")
    for i in range(BITS_PER_KEY):
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")))
    return word


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter's words as an array, for a table with the column ``key``."""
    words = keys.groupBy(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("word"))
    full = keys.sparkSession.range(blocks).withColumnRenamed("id", "block").join(words, "block", "left")
    ordered = F.sort_array(F.collect_list(F.struct("block", F.coalesce("word", F.lit(0)).alias("word"))))
    return full.agg(F.transform(ordered, lambda x: x["word"]).alias("words"))


def judged_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, host, path, rule, verdict`` for every distinct address of ``pages(url)``.

    ``rules`` has the columns host, path and verdict; ``rule`` is the deciding rule's host and
    path, or null. A repeated rule counts once, and of contrary ones ``block`` wins. A null
    address has an empty host and path and is allowed. No rules: everything is allowed.
    """
    rules = rules.groupBy(F.concat("host", "path").alias("key")).agg(F.max("verdict").alias("listed"), F.max(F.length("path")).alias("length"))
    size = rules.agg(F.count("*"), F.collect_set("length")).first()
    blocks = min(MOST_BLOCKS, 1 << max(4, (size[0] // KEYS_PER_BLOCK).bit_length()))
    urls = pages.select("url").distinct().select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.", -1)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(size[1])] or [F.lit(None).cast("string")]), lambda x: x.isNotNull())
    keys = F.flatten(F.transform(parents, lambda parent: F.transform(starts, lambda start: F.concat(parent, start))))
    words = bloom_filter(rules.select("key"), blocks).scalar()
    word = F.get(words, F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"))
    possible = urls.select("url", F.explode(keys).alias("key")).where(word.bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")))
    fitting = possible.join(rules, "key").groupBy("url").agg(F.max(F.struct(F.length("key").alias("n"), "key", "listed")).alias("best"))
    return urls.join(fitting, "url", "left").select(
        "url", "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.listed", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every row of the ``pages`` table by the section rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = judged_urls(pages, spark.sql(SECTION_RULES)).withColumnRenamed("url", "judged")
    return pages.join(judged, F.col("url").eqNullSafe(F.col("judged")), "left").select("page_id", "host", "path", "rule", "verdict")
