"""Licences of files or pages: texts matched to templates, and inheritance along paths.

Stretches of a text, across line breaks, are compared with licence texts,
source headers and short notices by the cosine of sparse TF-IDF vectors.  A path
without a licence of its own takes that of the nearest directory above it that
has one.  Everything is DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fincairn.llm.license_texts import LICENSE_TEXTS
from fincairn.llm.tables import stored

LEAST_COSINE = 0.8
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|copyright|notice)[^/]*$|/$"


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda x: x != "")


class Templates:
    """Licence texts as unit vectors; word weights come from how many files hold each word."""

    def __init__(self, texts: list[tuple[str, str, str]], holding: dict[str, int], files: int):
        self.rarest = math.log(files + 1) + 1
        self.weights = {x: math.log((files + 1) / (n + 1)) + 1 for x, n in holding.items()}
        self.rows, self.terms = [], []
        for number, (license_name, needed, text) in enumerate(texts):
            found = template_words(text)
            values = {x: n * self.weights[x] for x, n in Counter(found).items()}
            length = math.sqrt(sum(x * x for x in values.values()))
            self.terms += [(number, x, value / length) for x, value in values.items()]
            # Without all of these words the cosine stays below the least one.
            left = 1.0
            for word in sorted(values, key=lambda x: (-self.weights[x], x)):
                if left < LEAST_COSINE**2:
                    break
                left -= (values[word] / length) ** 2
                self.rows += [(number, license_name, needed, word, at, len(found)) for at, x in enumerate(found) if x == word]

    def anchors(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, "template int, license string, needed string, word string, at int, size int")


def template_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def own_licenses(files: DataFrame, texts: list[tuple[str, str, str]]) -> DataFrame:
    """The best match of each file that has one: file, license, similarity (ties: the first licence by name).

    A stretch is as long as the template and lies where a telling word of both
    coincides.  Telling words are the template's rarest; a stretch without any
    of them can't reach the least cosine.  Equal stretches, such as the headers
    of a project's files, are compared once.
    """
    spark = files.sparkSession
    vocabulary = sorted({x for _, _, text in texts for x in template_words(text)})
    split = files.where("text is not null").select("file", words(F.col("text")).alias("words"))
    held = split.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word")).groupBy("word").count().collect()
    templates = Templates(texts, {x: 0 for x in vocabulary} | {x.word: x["count"] for x in held}, files.count())
    anchors = templates.anchors(spark)

    telling = F.array(*(F.lit(x) for x in sorted({x[3] for x in templates.rows})))
    places = F.filter(F.transform("words", lambda x, i: F.struct(x.alias("word"), i.alias("place"))), lambda x: F.array_contains(telling, x["word"]))
    met = split.where(F.arrays_overlap("words", telling)).select("file", "words", F.inline(places)).join(anchors, "word")
    stretch = F.expr("slice(words, greatest(place - at, 0) + 1, size + least(place - at, 0))")
    met = met.select("file", "template", "license", "needed", stretch.alias("words")).where("needed = '' OR array_contains(words, needed)")
    met = stored(met.select("file", "template", "license", F.array_join("words", " ").alias("stretch")).distinct())

    weights = spark.createDataFrame([*templates.weights.items()], "word string, weight double")
    terms = spark.createDataFrame(templates.terms, "template int, word string, part double")
    counted = met.select("template", "stretch").distinct().select("template", "stretch", F.explode(F.split("stretch", " ")).alias("word")).groupBy("template", "stretch", "word").count()
    # Words of no template weigh as much as the rarest possible one.
    valued = counted.join(weights, "word", "left").withColumn("value", F.col("count") * F.coalesce("weight", F.lit(templates.rarest))).join(terms, ["template", "word"], "left")
    cosine = F.round(F.sum(F.col("value") * F.coalesce("part", F.lit(0.0))) / F.sqrt(F.sum(F.col("value") * F.col("value"))), 6)
    near = valued.groupBy("template", "stretch").agg(cosine.alias("similarity")).where(F.col("similarity") >= LEAST_COSINE)
    best = met.join(near, ["template", "stretch"]).groupBy("file").agg(F.min(F.struct((-F.col("similarity")).alias("away"), "license")).alias("best"))
    return best.select("file", "best.license", (-F.col("best.away")).alias("similarity"))


def licenses(files: DataFrame, texts: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Per row of ``files`` (file, path, text): file, path, license, similarity, inherited_from.

    ``texts`` has (licence, a word that a match must hold or nothing, text); by
    default common licences.  A licence file (LICENSE, COPYING and the like, or a
    path ending in a slash) speaks for its directory and all below it; one
    without a slash in its path speaks for all paths.  ``license`` is null where
    neither the file nor a directory above has one.  Rows with a null or empty
    text or path can still inherit or hold a licence.  ``file`` must tell rows
    apart; rows that share it share its best match.
    """
    own = stored(own_licenses(files, texts or LICENSE_TEXTS))
    paths = files.select("file", "path")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    speaking = own.join(paths.where(F.col("path").rlike(LICENSE_FILE)), "file").select(folder.alias("folder"), "license", "similarity")
    speaking = speaking.groupBy("folder").agg(F.min(F.struct((-F.col("similarity")).alias("away"), "license")).alias("best")).select("folder", F.col("best.license").alias("folder_license"))
    steps = F.split(folder, "/")
    ancestors = F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))
    above = paths.select("file", F.explode(ancestors).alias("folder")).distinct()
    nearest = above.join(speaking, "folder").groupBy("file").agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "folder_license")).alias("near"))
    joined = paths.join(own, "file", "left").join(nearest, "file", "left")
    return joined.select("file", "path", F.coalesce("license", "near.folder_license").alias("license"), "similarity", F.when(F.col("license").isNull(), F.col("near.folder")).alias("inherited_from"))


def page_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of the pages table: the page's own or that of the nearest page above its address."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = F.regexp_replace(F.regexp_replace("url", r"^[a-z]+://", ""), r"[?#].*$", "")
    # Tags within a line may stand inside a word, all others end one.
    text = F.regexp_replace(F.regexp_replace("html", r"(?i)</?(?:a|b|i|u|em|strong|span|small|code|font)\b[^>]*>", ""), r"<[^>]*>", " ")
    return licenses(pages.select(F.col("page_id").alias("file"), path.alias("path"), text.alias("text"))).withColumnsRenamed({"file": "page_id"})
