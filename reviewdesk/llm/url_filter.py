"""Filtering pages by their URL.

Explicit rules come first: each names a host, subdomains included, and the start
of a path, and the longest one that fits decides.  Other pages are looked up in a
list of blocked URLs, which may hold billions:

1. Both sides are brought to a canonical form (no scheme, ``www.``, trailing
   slash, query or fragment), so that variants of one page meet.
2. A blocked Bloom filter of the list tells in one lookup of one 64-bit word that
   a URL isn't listed.  Its size has a fixed bound
   whatever the list's length, so it can be sent to every executor.
3. Only URLs that pass it go to an exact join with the list, which removes
   the false positives.  A list too long for the filter lets more URLs through
   to that join and changes no result.

Defined cases: a missing URL or one without ``://`` has an empty host and path,
fits no rule and is allowed; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize
from reviewdesk.llm.bloom import with_possible
from reviewdesk.llm.corpus import table

#: (verdict, host, start of the path)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Labelled documents, chosen by a hash of their id, from which the words of abuse are learned.
LABELLED_ROWS = 20_000
#: A word of abuse is in at least this share of the toxic documents, and this share of the documents with it is toxic.
MIN_SHARE, MIN_PRECISION = 0.1, 0.9

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_host(url: Column) -> Column:
    return F.translate(_part(url, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return _part(url, 2)


def canonical(host: Column, path: Column) -> Column:
    """One form for all URLs of a page; NULL without a host."""
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, r"/+$", "")))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """struct(verdict, rule) of the longest rule that fits, else NULL."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1] + r[2]))
    found = [
        F.when(
            ((host == h) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(verdict).alias("verdict"), F.lit(h + p).alias("rule")),
        )
        for verdict, h, p in ordered
    ]
    nothing = F.lit(None).cast("struct<verdict:string,rule:string>")
    return F.coalesce(*found, nothing)


def filter_urls(pages: DataFrame, listed: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Judge ``pages`` (page_id, url) by the rules and by the URLs in ``listed.url``.

    Returns page_id, host, path, rule, verdict and listed, whether the exact list holds the URL
    of a page that no rule decides.
    """
    urls = materialize(
        listed.select(canonical(url_host(F.col("url")), url_path(F.col("url"))).alias("url")).filter("url IS NOT NULL").distinct(),
        "listed-urls",
    )
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parsed.withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "canonical", F.when(F.col("ruled").isNull(), canonical(F.col("host"), F.col("path")))
    )
    passed = with_possible(judged, "canonical", urls)
    hits = passed.filter("possible").join(urls.withColumn("listed", F.lit(True)), F.col("canonical") == urls["url"], "left")
    rest = passed.filter("NOT possible").withColumn("listed", F.lit(False))
    columns = ["page_id", "host", "path", "ruled", F.coalesce("listed", F.lit(False)).alias("listed")]
    return (
        hits.select(*columns)
        .unionByName(rest.select(*columns))
        .select(
            "page_id",
            "host",
            "path",
            F.col("ruled.rule").alias("rule"),
            F.coalesce("ruled.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
            "listed",
        )
    )


def _distinct_words(text: str) -> Column:
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))


def abusive_words(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """One row with ``abuse``, the words that tell toxic documents from clean ones; none without toxic documents.

    ``labels`` (doc_id, toxic) mark some of ``docs`` (doc_id, text).  The list is short at any size of the tables: each
    word is in a tenth of the toxic documents, so there are at most ten times as many as a document has on average.
    """
    known = labels.filter("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    known = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    # Each document also counts under the empty word, which so gets the number of toxic documents.
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.coalesce(_distinct_words("text"), F.array())))
    counts = known.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("toxic").alias("rows"))
    toxic = counts.filter("word = ''").select(F.col("toxic").alias("all_toxic"))
    telling = (F.col("toxic") >= F.col("all_toxic") * MIN_SHARE) & (F.col("toxic") >= F.col("rows") * MIN_PRECISION)
    found = counts.filter("word != '' AND toxic > 0").crossJoin(F.broadcast(toxic)).filter(telling)
    return found.agg(F.sort_array(F.collect_list("word")).alias("abuse"))


def abusive_urls(pages: DataFrame, words: DataFrame) -> DataFrame:
    """URLs of the pages that hold a word of the one row ``words``; other addresses of the same page are blocked with them."""
    return pages.select("url", "html").crossJoin(F.broadcast(words)).filter(F.arrays_overlap(_distinct_words("html"), "abuse")).select("url")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages of ``folder``, with the URLs of its abusive pages as the list."""
    pages = table(spark, folder, "pages")
    words = abusive_words(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return filter_urls(pages, abusive_urls(pages, words))
