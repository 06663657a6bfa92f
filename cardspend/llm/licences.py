"""Find licence texts by their canonical digest.

Case, punctuation, white space, copyright notices and equivalent spellings are
normalised away; the SHA-256 of what remains is looked up among those of known
licences by a hash join. The whole text of a document is looked up, and so is
each of its lines, which finds notices such as "Released under the MIT License."

* Null and empty texts match nothing.
* Repeated rows are looked up one by one and give repeated results.
* Other columns than the key are left out.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that count as equal, as in the matching guidelines for licence lists.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "authorisation": "authorization",
    "authorised": "authorized", "cancelled": "canceled", "centre": "center", "copyright owner": "copyright holder",
    "favour": "favor", "fulfil": "fulfill", "initialise": "initialize", "judgement": "judgment",
    "labour": "labor", "licence": "license", "modelled": "modeled",
    "noncommercial": "non commercial", "organisation": "organization", "practise": "practice",
    "programme": "program", "recognise": "recognize", "sub license": "sublicense", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful",
}


# Every licence has one of these words, so that other texts need no digest.
HINT = r"(?i)licen[cs]|permission|redistribut|public domain|warrant"

# A copyright notice has a sign, a year or a place for one; the word alone also occurs within licences.
NOTICE = r"(?:\bcopyright\W{0,9}(?:\(c\)|©|(?:19|20)\d\d\b|yyyy\b|year\b)|©|\(c\)\W{0,3}(?:19|20)\d\d\b)"
# Words that follow a notice in known licences, where it ends even without a line break.
AFTER_NOTICE = r"\b(?:" + "|".join([
    "permission is hereby", "permission to use", "redistribution and use", "everyone is permitted", "licensed under",
    "released under", "this work is", "this software is", "this program is", "this library is", "this program comes",
    "gnomovision comes", "contributor s"]).replace(" ", r"\W+") + r")\b"
# Names may go on in the next lines of a paragraph; without such words, a notice ends with its line.
WHOLE_NOTICE = rf"{NOTICE}(?:(?:.|\n(?!\s*\n)){{0,300}}?(?=\s*{AFTER_NOTICE})|.*)"

TERMS = r"(?s)^.*?\bEND OF TERMS AND CONDITIONS\b"


def canonical(text: Column) -> Column:
    """Lower-case words of a text without copyright notices, in one spelling."""
    rest = F.regexp_replace(F.lower(text), rf"{WHOLE_NOTICE}|\ball\s+rights\s+reserved\b", " ")
    plain = F.trim(F.regexp_replace(rest, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS.items():
        plain = F.regexp_replace(plain, rf"\b{spelling}\b", usual)
    return plain


def digest(text: Column) -> Column:
    """Digest of the canonical text; null where nothing is left."""
    plain = canonical(text)
    return F.when(plain != "", F.sha2(plain, 256))


def known_licences(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """(digest, licence): of the texts that come with the library, or of a folder of ``NAME.txt``.

    One file may hold several texts of equal meaning, set apart by lines of ``---``.
    """
    if folder is None:
        files = [(f.name, f.read_text("utf-8")) for f in (resources.files(__package__) / "licence_texts").iterdir()]
        read = spark.createDataFrame(files, "path string, value string")
    else:
        read = spark.read.text(folder, wholetext=True).select(F.col("_metadata.file_name").alias("path"), "value")
    texts = read.select(F.regexp_replace("path", r"\.txt$", "").alias("licence"),
                        F.explode(F.split("value", r"(?m)^---$")).alias("text"))
    # what follows the terms explains how to apply them, and many copies leave it out
    texts = texts.select("licence", F.explode(F.array("text", F.regexp_extract("text", TERMS, 0))).alias("text"))
    return texts.select(digest(F.col("text")).alias("digest"), "licence").where("digest is not null") \
        .groupBy("digest").agg(F.min("licence").alias("licence"))


def scan(documents: DataFrame, known: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each known text found: (key, licence, line), line 0 for the whole document."""
    hinted = documents.where(F.col(text).rlike(HINT)).select(key, F.col(text).alias("_text"))
    units = hinted.select(key, F.posexplode(F.concat(F.array("_text"), F.split("_text", "\n"))).alias("line", "_unit"))
    found = units.where(F.col("_unit").rlike(HINT)).select(key, "line", digest(F.col("_unit")).alias("digest"))
    return found.join(known, "digest").select(key, "licence", F.col("line").cast("long").alias("line"))
