"""Licences of files: TF-IDF cosine of headers and licence files to templates, then inheritance from the nearest directory.

Everything is a DataFrame operation.  A file's own licence comes from its statements: comment blocks,
paragraphs and single lines, and the whole text of a licence file.  A file without one takes that of the
closest directory on its path which holds a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.license_texts import known_texts

#: Parts of words of which a text must hold one to count as a statement about its licence.
HINTS = ("icens", "icenc", "ICENS", "ICENC", "ermission", "PERMISSION", "edistribut", "REDISTRIBUT", "ublic domain", "PUBLIC DOMAIN",
         "reative Commons", "REATIVE COMMONS", "CC0")
#: Weighted terms of templates that are sent to all tasks; more are joined by a shuffle.
MOST_BROADCAST_TERMS = 1_000_000
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([-._].*)?$"


def _hinted(text: Column) -> Column:
    found = F.lit(False)
    for hint in HINTS:
        found = found | text.contains(hint)
    return found


def _terms(text: str) -> Column:
    """Words, numbers and version numbers in small letters, a full stop at the end left out."""
    return F.expr(f"filter(transform(split(lower({text}), '[^a-z0-9.]+'), x -> rtrim('.', x)), x -> x <> '')")


def _statements(text: Column, whole: Column) -> Column:
    """Parts of a text that may state a licence, each once: lines, paragraphs, blocks between empty lines, and all of it if ``whole``.

    A paragraph of a comment ends at a line without letters and digits, a block only at an empty line.
    Comment signs need no care, as terms hold letters, digits and full stops only.
    """
    return F.array_distinct(F.concat(
        F.split(text, r"\r?\n"), F.split(text, r"\n[\s\p{Punct}]*\n"), F.split(text, r"\n[ \t\r]*\n"),
        F.when(whole, F.array(text)).otherwise(F.array().cast("array<string>"))))


def template_table(spark: SparkSession, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Templates, by default those of common licences, as rows (license_id, template)."""
    return spark.createDataFrame(known_texts() if templates is None else templates, "license_id string, template string")


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, least_cosine: float = 0.7,
                  path_column: str = "path", text_column: str = "text") -> DataFrame:
    """Return (path, license_id, basis, similarity, license_directory) for each input row.

    ``basis`` is 'own' (a statement of the file matches a template), 'inherited' (from a licence file in its
    directory or the nearest one above) or 'none'.  Among templates and statements the largest cosine wins,
    among equals the first identifier; among licence files of a directory likewise.  Null texts count as
    empty; rows with a null path have no directory.  Rows that repeat a path share the file's licence.
    Other columns of ``files`` are ignored.
    """
    templates = templates if templates is not None else template_table(files.sparkSession)
    files = files.select(F.col(path_column).cast("string").alias("path"), F.col(text_column).cast("string").alias("text"))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    lines = files.where(_hinted(F.col("text")) & F.col("path").isNotNull()).select(
        "path", F.explode(_statements(F.col("text"), name.rlike(LICENCE_FILE))).alias("line")).where(_hinted(F.col("line"))).distinct()
    own = _closest_templates(lines, templates, least_cosine).groupBy("path").agg(
        F.max_by("license_id", "rank").alias("own_license"), F.max("similarity").alias("own_similarity"))

    directory = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    granted = own.where(name.rlike(LICENCE_FILE)).groupBy(directory.alias("license_directory")).agg(
        F.max_by("own_license", F.struct("own_similarity", F.expr("transform(split(own_license, ''), x -> -ascii(x))"))).alias("granted"),
        F.max("own_similarity").alias("granted_similarity"))
    # Each directory once, with itself and all directories above it.
    parts = F.split("directory", "/")
    above = files.where("path is not null").select(directory.alias("directory")).distinct().select(
        "directory", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")).select(
        "directory", "depth", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/").alias("license_directory")).where(
        "depth > 0 or license_directory = ''").distinct()
    nearest = above.join(granted, "license_directory").groupBy("directory").agg(
        F.max_by(F.struct("granted", "granted_similarity", "license_directory"), "depth").alias("near"))

    found = files.select("path", directory.alias("directory")).join(own, "path", "left").join(nearest, "directory", "left")
    has_own = F.col("own_license").isNotNull()
    return found.select(
        "path", F.coalesce("own_license", "near.granted").alias("license_id"),
        F.when(has_own, "own").when(F.col("near").isNotNull(), "inherited").otherwise("none").alias("basis"),
        F.coalesce("own_similarity", "near.granted_similarity").alias("similarity"),
        F.when(~has_own, F.col("near.license_directory")).alias("license_directory"))


def _closest_templates(lines: DataFrame, templates: DataFrame, least_cosine: float) -> DataFrame:
    """(path, license_id, similarity, rank) of statements and templates at a large enough cosine of TF-IDF weights."""
    numbered = templates.select("license_id", "template", F.xxhash64("license_id", "template").alias("template_no"))
    terms = numbered.select("license_id", "template_no", F.explode(_terms("template")).alias("term")).groupBy(
        "license_id", "template_no", "term").agg(F.count("*").alias("tf"))
    n = templates.count()
    rarity = terms.groupBy("term").agg((F.log((n + 1) / (F.count("*") + 1)) + 1).alias("idf"))
    weighted = terms.join(rarity, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    lengths = weighted.groupBy("template_no").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_length"))
    weighted = weighted.join(lengths, "template_no").select("license_id", "template_no", "term", "weight", "template_length")

    few = weighted.count() <= MOST_BROADCAST_TERMS
    rarity, weighted = (F.broadcast(rarity), F.broadcast(weighted)) if few else (rarity, weighted)

    of_line = lines.select("path", F.xxhash64("line").alias("line_no"), F.explode(_terms("line")).alias("term")).groupBy(
        "path", "line_no", "term").agg(F.count("*").alias("tf")).join(rarity, "term", "left").withColumn(
        "weight", F.col("tf") * F.coalesce("idf", F.lit(1.0) + F.log(F.lit(n + 1.0))))
    length = of_line.groupBy("path", "line_no").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    dots = of_line.join(weighted.withColumnRenamed("weight", "template_weight"), "term").groupBy(
        "path", "line_no", "license_id", "template_no", "template_length").agg(F.sum(F.col("weight") * F.col("template_weight")).alias("dot"))
    cosine = F.round(F.col("dot") / F.col("length") / F.col("template_length"), 9)
    first = F.expr("transform(split(license_id, ''), x -> -ascii(x))")
    return dots.join(length, ["path", "line_no"]).withColumn("similarity", cosine).where(
        F.col("similarity") >= least_cosine).select("path", "license_id", "similarity", F.struct("similarity", first.alias("first")).alias("rank"))
