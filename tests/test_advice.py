import json

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from occurisk.functions import text

# Made-up advice texts covering the parsing edge cases.
ODD_TEXTS = [
    "Intro : before any header\n## 1. Personnes exposées\n- Clerk : automate. Human : review\n"
    "1. Clerk : retrain\n4. Clerk : retrain\n10. Baker : retrain\n- 1. Clerk : retrain\n"
    "Personnes exposees\n: advice only\n\n\n\n**ENTREPRISES**\r\n-- **Nurse** : keep\t\r\n"
    "Buyer : conseille les entreprises\n3. Entreprises\nPostes a preserver\n• Clerk : x\n"
    "| Cook | long line |\n---\n  ",
    "",
    None,
    "no header : here\nonly lines\n",
    "PERSONNES EXPOSÉES\nA : b\nPostes à préserver\n - A : b B : c\u0085C : d\x1cD : e",
    "2. Entreprises\nA : 1\n3. Postes\nB : 2\n2.\nC : 3\n١٢. D : 4",
]


# (text, line_no, section_no, item_no, job, advice) of every item above.
ODD_ITEMS = [
    (0, 3, 1, 1, "Clerk", "automate. Human : review"),
    (0, 5, 1, 2, "Clerk", "retrain"),
    (0, 6, 1, 3, "Baker", "retrain"),
    (0, 7, 1, 4, "1. Clerk", "retrain"),
    (0, 9, 1, 5, "", "advice only"),
    (0, 11, 2, 1, "Nurse", "keep"),
    (0, 15, 3, 1, "• Clerk", "x"),
    (4, 4, 3, 1, "A", "b"),
    (4, 5, 3, 2, "B", "c"),
    (4, 6, 3, 3, "C", "d"),
    (4, 7, 3, 4, "D", "e"),
    (5, 2, 2, 1, "A", "1"),
    (5, 4, 3, 1, "B", "2"),
    (5, 6, 2, 2, "C", "3"),
    (5, 7, 2, 3, "D", "4"),
]
ODD_LINES = {
    0: ["Intro : before any header", "1. Personnes exposées", "- Clerk : automate. Human : review", "1. Clerk : retrain", "4. Clerk : retrain",
        "10. Baker : retrain", "- 1. Clerk : retrain", "Personnes exposees", ": advice only", "ENTREPRISES", "-- Nurse : keep",
        "Buyer : conseille les entreprises", "3. Entreprises", "Postes a preserver", "• Clerk : x", "Cook  long line"],
    3: ["no header : here", "only lines"],
    4: ["PERSONNES EXPOSE\u0301ES", "A : b", "Postes à préserver", "- A : b", "B : c", "C : d", "D : e"],
    5: ["2. Entreprises", "A : 1", "3. Postes", "B : 2", "2.", "C : 3", "١٢. D : 4"],
}


def test_strip_removes_every_white_space_character(spark):
    codes = spark.range(1, 0xD800).selectExpr("id", "decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE') AS c")
    odd = codes.select("id", text.unicode_strip(F.concat("c", F.lit("a b"), "c")).alias("found"), F.col("c").rlike(rf"(?U)^{text.WS_CLASS}$").alias("white"), "c")
    assert odd.filter("white").count() == 29
    assert odd.filter(F.col("found") != F.when(F.col("white"), "a b").otherwise(F.concat("c", F.lit("a b"), "c"))).count() == 0
