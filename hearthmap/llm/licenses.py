"""Licence scans: recognise texts that are a known licence or licence notice.

Texts and known licences are brought into one canonical form, and the digests
of whole canonical texts are joined. Only built-in column functions are used.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that follow "copyright" in running text and are no holder's name.
NO_NAME = r"(?i:and|or|(?:holder|owner|notice|law|licen[sc]e|statement|disclaimer|infringement|right)s?)\b"

#: A line that states a copyright holder; the line end and addresses in angle brackets below go with it,
#: as does "all rights reserved" if more text follows.
#: "Copyright" must be followed by a sign, a year, a placeholder or a capitalised name, and "(c)", which
#: also numbers paragraphs, by one of the first three: a wrapped licence has other lines that begin so.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:"
    rf"(?i:copyright)\b[ \t,:]*(?:(?i:held )?(?i:by) )?(?:(?i:\(c\)|yyyy\b|year\b)|[©\d<\[{{]|(?!{NO_NAME})\p{{Lu}})"
    r"|(?i:\(c\))[ \t]*(?:(?i:copyright)\b|[©\d<\[{])"
    r"|©)[^\n]*(?:\n[ \t]*<[^<>\n]*>)*(?:\s*(?i:all rights reserved)\.?(?=\s+\S))?\n?"
)

#: Where the terms of a licence end and advice on how to apply it begins, which many copies leave out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Spellings that mean the same in a licence, after punctuation became spaces.
EQUIVALENTS = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "acknowledgement": "acknowledgment",
    "copyright owner": "copyright holder",
    "organisation": "organization",
    "authorised": "authorized",
    "per cent": "percent",
    "https ": "http ",
    "the regents and contributors": "the copyright holders and contributors",
    "the regents or contributors": "the copyright holder or contributors",
}

#: The organisation that a BSD licence names in its last clause.
ENDORSER = r"\bneither the name of .{1,200}? nor the names of "


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines and punctuation, single spaces, one spelling."""
    plain = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for other, usual in EQUIVALENTS.items():
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    return F.regexp_replace(plain, ENDORSER, "neither the name of the holder nor the names of ")


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of the licences and notices that come with the library.

    A licence with advice on how to apply it has a second row without the advice.
    """
    texts = []
    for file in sorted((Path(__file__).parent / "licences").glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        texts += [(file.stem, text)] + [(file.stem, terms + end)] * bool(end)
    return spark.createDataFrame(texts, "license string, text string")


def scan(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """``docs`` with ``digest`` and ``license``: the known licence that the whole text is, or NULL.

    ``licenses`` has ``license`` and ``text``; of several names for one canonical
    text the first in order is used. Texts without a letter or digit, NULL
    included, have a NULL digest and match nothing. Existing columns of these
    names are replaced; every input row comes back once.
    """

    def digest(text: Column) -> Column:
        plain = canonical(text)
        return F.when(plain != "", F.sha2(plain, 256))

    known = licenses.select(digest(F.col("text")).alias("digest"), "license").where("digest is not null")
    known = known.groupBy("digest").agg(F.min("license").alias("license"))
    return docs.drop("license").withColumn("digest", digest(F.col("text"))).join(known, "digest", "left")
