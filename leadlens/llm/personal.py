"""Personal data in texts: proposed by patterns, confirmed by checksums, scored by context.

E-mail addresses, IP addresses, card and phone numbers count wherever their form
and checksum are right. Weaker forms (bank account, social security and local
phone numbers) also need words nearby that say what they are, unless a checksum
confirms them.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import documents

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "local_phone")
SPANS = "kinds array<string>, starts array<long>, ends array<long>, scores array<double>"
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9][0-9.]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?0?[0-9]{2,4}\)?[ -][0-9]{3,4}[ -][0-9]{3,4}(?![0-9.-])")

# Words that, within 40 characters, say what a number is.
CONTEXT = {
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.I),
    "ssn": re.compile(r"ssn|social security|tax id", re.I),
    "local_phone": re.compile(r"phone|call|tel|mobile|fax|contact", re.I),
}
BASE_SCORE = {"iban": 0.2, "ssn": 0.3, "local_phone": 0.3}
NEAR = 40
LEAST_SCORE = 0.6


def luhn(digits: str) -> bool:
    """Card checksum: every second digit from the right is doubled, less 9 if above 9."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Bank account checksum: first four characters last, letters as 10 to 35, remainder 1."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def emails(text: str):
    """Addresses from left to right. Looking back from each @ keeps long texts linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def addresses(text: str):
    for run in DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            for m in IP.finditer(text, run.start(), run.end()):
                if all(len(p) <= 3 and int(p or 0) <= 255 for p in (
                        part.lstrip("0") for part in m[0].split("."))):
                    yield m.span()


def numbers(text: str, pattern: re.Pattern, least: int, most: int, check=None):
    for m in pattern.finditer(text):
        digits = m[0].translate(_NO_MARKS)
        if least <= len(digits) <= most and (check is None or check(digits)):
            yield m.span()


_NO_MARKS = str.maketrans("", "", " ().+-")


def find_spans(text: str) -> list[tuple[int, int, str, float]]:
    """(start, order of kind, end, score) of a whole text, sorted; ends are exclusive."""
    found = [(a, 0, b, 1.0) for a, b in emails(text)]
    if any(d in text for d in "0123456789"):
        found += [(a, 1, b, 1.0) for a, b in addresses(text)]
        found += [(a, 2, b, 1.0) for a, b in numbers(text, CARD, 14, 19, luhn)]
        found += [(a, 3, b, 1.0) for a, b in numbers(text, PHONE, 10, 15)]
        taken = sorted((a, b) for a, _, b, _ in found)
        for kind, pattern in (("iban", IBAN), ("ssn", SSN), ("local_phone", LOCAL_PHONE)):
            for m in pattern.finditer(text):
                near = text[max(0, m.start() - NEAR):m.end() + NEAR]
                score = BASE_SCORE[kind] + 0.4 * bool(CONTEXT[kind].search(near))
                if kind == "iban":
                    score += 0.4 * mod97(m[0].replace(" ", ""))
                if score >= LEAST_SCORE and not any(
                        a < m.end() and m.start() < b for a, b in taken):
                    found.append((m.start(), KINDS.index(kind), m.end(), score))
    return sorted(found)


def personal_data(text: Column) -> Column:
    """Struct of ``SPANS`` for each whole text, by start; positions count characters.

    A null text has none.
    """

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [find_spans(t or "") for t in texts]
        return pd.DataFrame({
            "kinds": [[KINDS[s[1]] for s in r] for r in rows],
            "starts": [[s[0] for s in r] for r in rows],
            "ends": [[s[2] for s in r] for r in rows],
            "scores": [[s[3] for s in r] for r in rows]})

    return find(text)


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much personal data of each kind it has, and where."""
    found = documents(spark, root).select("doc_id", personal_data(F.col("text")).alias("s"))
    spans = found.select("doc_id", F.arrays_zip("s.kinds", "s.starts", "s.ends").alias("spans"))

    def listed(of) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(
            ":", s["kinds"], s["starts"], s["ends"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kinds"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kinds"].isin(*KINDS[:4]))
    return spans.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:4]],
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
