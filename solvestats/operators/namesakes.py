"""Names that are probably the same despite accents, capitals, spaces or a slip."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvestats.session import cut_lineage


def plain_form(name: Column) -> Column:
    """``name`` in lower case, without accents and with single spaces."""
    # Defined here so that executors get it with the job and need not have this package.
    def plain(text: str) -> str:
        letters = unicodedata.normalize("NFD", text.lower())
        return " ".join("".join(c for c in letters if unicodedata.category(c) != "Mn").split())

    @F.pandas_udf("string")
    def plain_names(names: pd.Series) -> pd.Series:
        return names.map(plain, na_action="ignore")

    return plain_names(name)


def _shortened(form: str) -> Column:
    """The form itself and, for each place, what is left without the character there."""
    text = F.col(form)
    whole = F.struct(text.alias("rest"), F.lit(0).alias("place"), F.lit("").alias("gone"))
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.struct(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))).alias("rest"),
        i.alias("place"), F.substring(text, i, F.lit(1)).alias("gone")))
    return F.concat(F.array(whole), F.when(F.length(text) > 0, without).otherwise(F.array().cast(without_type())))


def without_type() -> str:
    return "array<struct<rest:string,place:int,gone:string>>"


def one_edit_apart(forms: DataFrame) -> DataFrame:
    """Pairs ``name`` < ``other_name`` of the distinct texts in column ``form``
    that one inserted, deleted, replaced or swapped character turns into each other.

    Such texts are equal once the right character is left out of one or both,
    so they meet in a join on what is left, and the places left out tell
    whether it is one edit.  No other texts are compared.
    """
    cut = forms.select("form", F.explode(_shortened("form")).alias("cut")).select("form", "cut.*")
    a, b = cut.alias("a"), cut.alias("b")
    places = F.col("a.place") - F.col("b.place")
    inserted = (F.col("a.place") == 0) | (F.col("b.place") == 0)
    swapped = (F.abs(places) == 1) & (F.col("a.gone") == F.col("b.gone"))
    met = a.join(b, (F.col("a.rest") == F.col("b.rest")) & (F.col("a.form") < F.col("b.form")) & (inserted | (places == 0) | swapped))
    return met.select(F.col("a.form").alias("name"), F.col("b.form").alias("other_name")).distinct()


def likely_namesakes(profiles: DataFrame) -> DataFrame:
    """Plain names spelt in several ways (``edits`` 0), and pairs of plain names
    one edit apart (``edits`` 1), with the accounts that bear either.

    Rows with fewer than two accounts are left out.
    """
    spelt = profiles.filter(F.col("name").isNotNull()).select("name").distinct().withColumn("form", plain_form(F.col("name")))
    spelt = cut_lineage(spelt, "plain_names")
    owners = profiles.select("name", "link").distinct().join(spelt, "name").select("form", "link").distinct()
    forms = owners.groupBy("form").agg(F.count(F.lit(1)).alias("accounts"))
    several = spelt.groupBy("form").agg(F.count(F.lit(1)).alias("spellings")).filter("spellings > 1")
    same = several.join(forms, "form").select(
        F.col("form").alias("name"), F.col("form").alias("other_name"), F.lit(0).alias("edits"), "accounts")

    # An account with both names counts once; only accounts of several names matter here.
    names = owners.groupBy("link").agg(F.collect_set("form").alias("forms")).filter(F.size("forms") > 1)
    both = names.select("link", "forms", F.explode("forms").alias("name")).select("name", F.explode("forms").alias("other_name")).filter(
        "name < other_name").groupBy("name", "other_name").agg(F.count(F.lit(1)).alias("shared"))
    pairs = one_edit_apart(spelt.select("form").distinct())
    counted = (
        pairs.join(forms.toDF("name", "accounts_a"), "name").join(forms.toDF("other_name", "accounts_b"), "other_name")
        .join(both, ["name", "other_name"], "left")
    )
    accounts = F.col("accounts_a") + F.col("accounts_b") - F.coalesce("shared", F.lit(0))
    close = counted.select("name", "other_name", F.lit(1).alias("edits"), accounts.alias("accounts"))
    return same.unionByName(close).filter("accounts > 1")
