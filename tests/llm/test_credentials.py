"""Recall and false alarms of the character models on strings they have not learned from."""

from __future__ import annotations

import base64
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from stationstats.llm.credentials import labelled_strings, learn_log_ratios, secret_spans
from stationstats.llm.staging import Staging


@pytest.fixture(scope="module")
def learned(spark, data_root):
    return learn_log_ratios(labelled_strings(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text")))


def share_found(spark, values, learned):
    docs = spark.createDataFrame([(k, f"see {value} there") for k, value in enumerate(values)], "doc_id long, text string")
    return secret_spans(docs, learned, Staging(spark, "held-out")).select(F.avg((F.size("spans") > 0).cast("int"))).first()[0]


@pytest.mark.parametrize("form", ["letters and digits", "base64", "upper case"])
def test_unseen_keys_are_found(spark, learned, form):
    # Keys made up for this test.
    rng = random.Random(form)
    make = {"letters and digits": lambda n: "".join(rng.choices(string.ascii_letters + string.digits, k=n)),
            "base64": lambda n: base64.b64encode(rng.randbytes(n)).decode(),
            "upper case": lambda n: "".join(rng.choices(string.ascii_uppercase + string.digits, k=n))}[form]
    assert share_found(spark, [make(rng.randint(20, 44)) for _ in range(1000)], learned) >= 0.98


def test_unseen_identifiers_are_left_alone(spark, data_root, learned):
    # Names joined from words of documents other than those learned from.
    texts = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("doc_id % 97 = 5").select("text").limit(300).collect()
    words = sorted({w for t in texts for w in re.findall(r"\b[a-z]{3,12}\b", t.text or "")})
    rng, names = random.Random(8), []
    while len(names) < 1000:
        parts = rng.choices(words, k=rng.randint(3, 6))
        name = rng.choice(["_".join(parts), "-".join(parts), "/".join(parts), "".join(p.title() for p in parts), "_".join(parts).upper()])
        names += [name] if len(name) >= 20 else []
    assert share_found(spark, names, learned) <= 0.02


def test_names_in_programs_are_left_alone(spark, learned):
    names = ["ArrayIndexOutOfBoundsException", "MAXIMUM_SELECT_TIMEOUT", "YearMonthIntervalType", "ExtensionScalarOpsMixin",
             "PROTO_MINIMUM_SUPPORTED", "CumulativeSumOptions", "src/main/resources/application", "getDefaultSharedPreferences"]
    assert share_found(spark, names, learned) == 0
