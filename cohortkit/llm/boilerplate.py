"""Boilerplate lines of web pages, told by how many sites show them.

Each distinct line keeps a HyperLogLog sketch of its sites, and sketches merge
by aggregation.  An estimate far from the limit decides alone; lines near it get
an exact count of their sites.  Lines on too many sites are removed everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.corpus import read_table
from cohortkit.session import materialize

MAX_SITES = 10              # a line on more sites is boilerplate
SKETCH_BITS = 11            # standard error of about 2 %
NEAR = 0.15                 # share of the limit within which sites are counted exactly

_BREAKS = r"(?i)<(?:/?(?:p|div|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title|body|head|html)|br)\b[^>]*>"


def page_text(html: Column) -> Column:
    """Visible text of a page, one line for each block element."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(F.translate(text, "\r\n", "  "), _BREAKS, "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def site(url: Column) -> Column:
    """Host of a URL in lower case, without a leading ``www.``."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, r"^[^/]*//([^/:?#]+)", 1)), r"^www\.", "")


def page_lines(parsed: DataFrame) -> DataFrame:
    """One row per line of the parsed pages: ``page``, ``site``, ``place`` and
    ``digest``."""
    return parsed.select("page", site(F.coalesce("url", F.lit(""))).alias("site"), F.posexplode("lines").alias(
        "place", "line")).withColumn("digest", F.xxhash64(F.lower("line"))).drop("line")


def widespread(lines: DataFrame, max_sites: int = MAX_SITES) -> DataFrame:
    """``digest`` and ``sites`` of the lines on more than ``max_sites`` sites."""
    margin = max(1.0, NEAR * max_sites)
    spread = materialize(lines.groupBy("digest").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") > max_sites - margin), "line-spread")
    near = spread.where(F.col("sites") <= max_sites + margin).select("digest")
    exact = (lines.select("digest", "site").join(near, "digest").distinct()
             .groupBy("digest").agg(F.count("*").alias("sites")).where(F.col("sites") > max_sites))
    return spread.where(F.col("sites") > max_sites + margin).union(exact)


def remove_boilerplate(pages: DataFrame, max_sites: int = MAX_SITES) -> DataFrame:
    """``page_id``, ``url``, remaining ``text``, ``lines`` and ``removed_lines``
    for every page.

    Repeated rows stay apart.  A page without visible lines has an empty text,
    and pages without a URL count as one site.
    """
    lines = F.transform(F.split(page_text(F.coalesce("html", F.lit(""))), "\n"), lambda line: F.trim(line))
    parsed = materialize(pages.select(F.monotonically_increasing_id().alias("page"), "page_id", "url", F.filter(
        lines, lambda line: line != "").alias("lines")), "parsed-pages")
    shown = page_lines(parsed)
    removed = (shown.join(widespread(shown, max_sites), "digest").groupBy("page")
               .agg(F.collect_list("place").alias("removed")))
    gone = F.coalesce("removed", F.array().cast("array<int>"))
    kept = F.filter("lines", lambda line, place: ~F.array_contains(gone, place))
    return parsed.join(removed, "page", "left").select(
        "page_id", "url", F.array_join(kept, "\n").alias("text"), F.size("lines").alias("lines"),
        F.size(gone).alias("removed_lines"))


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of all pages of a corpus folder without cross-site boilerplate."""
    return remove_boilerplate(read_table(spark, folder, "pages"))
