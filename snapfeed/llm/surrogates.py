"""Keyed surrogates for personal data: each entity gets one replacement of its own type and format.

Letters and digits of addresses, numbers and secrets are permuted by a keyed
cipher over exactly the strings of the same format, so different entities stay
different and equal ones equal. Given names come from pools of the same gender
and script, family names from syllables; both are lengthened until no two names
of the corpus share a replacement.
"""

from __future__ import annotations

import hashlib
import re
import string
import sys
import unicodedata
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from snapfeed.llm.arrow import text_slices
from snapfeed.session import materialize, run_folder

_TITLES = {"m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н"), "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа"), "n": ("Dr", "Prof", "Mx")}
_GENDER = {t: g for g, titles in _TITLES.items() for t in titles}
#: Entity types in order of precedence.
PATTERNS = {
    # The parts of an address have these lengths at most; without them, a long run of letters would be scanned from each of its letters.
    "email": r"[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})+",
    "secret": r"(?:(?<=token = \")|(?<=password=)|(?<=password = \")|(?<=secret=)|(?<=api_key=))[\w+/=-]{8,}|\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\bghp_\w{36}\b|\bsk-[\w-]{20,}|\b(?=[a-fA-F]*\d)(?=\d*[a-fA-F])[0-9a-fA-F]{16,}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "card": r"\b\d(?:[ -]?\d){12,18}\b",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}\b|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}\b|\b\d{3}[.-]\d{3}[.-]\d{4}\b",
    "name": r"\b(?P<title>" + "|".join(_GENDER) + r")\b\.? (?P<person>[^\W\d_][\w'-]+(?: [^\W\d_a-zа-я][\w'-]+)?)",
}
_FIND = re.compile("|".join(f"(?P<{k}>{p})" for k, p in PATTERNS.items()))
#: A text without any of these holds no entity.
_HINT = re.compile(r"\d|@|" + "|".join(_GENDER))
_WORD = re.compile(r"[^\W\d_][\w'-]*")
#: Given names by script and gender, and syllables of family names by script.
_GIVEN = {
    "latin": {"m": ("Adam", "Bruno", "Daniel", "Felix", "Hugo", "Leon", "Marco", "Oscar"), "f": ("Alma", "Clara", "Elena", "Irene", "Julia", "Lena", "Nora", "Sofia"), "n": ("Alex", "Chris", "Jamie", "Kim", "Noel", "Robin", "Sam", "Toni")},
    "cyrillic": {"m": ("Антон", "Борис", "Иван", "Павел"), "f": ("Анна", "Вера", "Елена", "Ольга"), "n": ("Саша", "Женя", "Валя", "Шура")},
}
_SYLLABLES = {"latin": [a + b for a in "bdfgklmnprstv" for b in "aeiou"], "cyrillic": [a + b for a in "бвгдклмнпрст" for b in "аеиоу"]}
#: Characters that are replaced by others of the same alphabet; further scripts have theirs in ``_other_alphabets``.
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase, "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ")


@lru_cache(maxsize=1)
def _other_alphabets() -> dict[tuple[str, str, int], str]:
    """Letters and digits outside ASCII by script, category (capital, small, digit and so on) and Unicode plane."""
    found: dict[tuple[str, str, int], list[str]] = {}
    for c in map(chr, range(128, sys.maxunicode + 1)):
        if c.isalnum() and not any(c in a for a in _ALPHABETS):
            found.setdefault(_script(c), []).append(c)
    return {k: "".join(v) for k, v in found.items()}


def _script(c: str) -> tuple[str, str, int]:
    return unicodedata.name(c, "").split(" ")[0].split("-")[0], unicodedata.category(c), ord(c) >> 16


@lru_cache(maxsize=10_000)
def _alphabet(c: str) -> str | None:
    """The characters that may replace this one; None if it stays."""
    common = next((a for a in _ALPHABETS if c in a), None)
    return common or (_other_alphabets()[_script(c)] if c.isalnum() else None)


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(map(str, parts)).encode(), key=key, digest_size=16).digest())


def _permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of the numbers below ``size``: a Feistel network, walked until it lands below."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for i in range(6):
            left, right = right, left ^ (_number(key, tweak, i, right) & mask)
        value = left << half | right
        if value < size:
            return value


def _same_format(value: str, key: bytes, kind: str) -> str:
    """Permute the letters and digits of a value among all values of its format; other characters stay."""
    if kind == "secret" and len(value) > 256:  # one number for all characters would take time with the square of the length
        return "".join(_same_format(value[i : i + 256], key, kind) for i in range(0, len(value), 256))
    if kind == "ip":
        numbers = [int(n) for n in value.split(".")]
        if max(numbers) < 256:
            total = _permute(sum(n << 8 * i for i, n in enumerate(numbers)), 1 << 32, key, kind)
            return ".".join(str(total >> 8 * i & 255) for i in range(4))
    fixed = value.index("@") + 1 if kind == "email" else len(value)
    tail = "." + value.rsplit(".", 1)[1] if kind == "email" else ""
    start = 4 if kind == "secret" and value[:4] in ("AKIA", "ASIA", "ghp_") else 0
    own = [_alphabet(c) for c in value[: len(value) - len(tail)]]
    own[:start] = [None] * start
    if kind == "secret" and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value):
        own = ["0123456789ABCDEF" if value.isupper() else "0123456789abcdef"] * len(value)
    shape = "".join("-" if a is None else a[0] for a in own) + "".join(c for c, a in zip(value, own) if a is None) + tail
    number, size = 0, 1
    for c, a in zip(value, own):
        if a:
            number, size = number * len(a) + a.index(c), size * len(a)
    if size == 1:
        return value[:fixed] if fixed == 0 else value
    number, out = _permute(number, size, key, kind + shape), []
    for c, a in zip(reversed(value[: len(own)]), reversed(own)):
        if a:
            number, digit = divmod(number, len(a))
            c = a[digit]
        out.append(c)
    return "".join(reversed(out)) + tail


def _name(value: str, gender: str, key: bytes, syllables: int, more: int) -> str:
    """A name of the same gender, script and number of words; the family name has ``syllables``, the given name ``more`` after its first part."""
    given, _, family = value.rpartition(" ")
    made = _spelled(family, key, "family", syllables)
    return f"{_given(given, gender, key, more)} {made}" if given else made


def _name_script(word: str) -> str:
    return "cyrillic" if re.search("[а-яё]", word.lower()) else "latin"


def _spelled(word: str, key: bytes, use: str, syllables: int) -> str:
    parts, number, made = _SYLLABLES[_name_script(word)], _number(key, use, word.casefold(), syllables), ""
    for _ in range(syllables):
        number, i = divmod(number, len(parts))
        made += parts[i]
    return made.capitalize()


def _given(word: str, gender: str, key: bytes, more: int) -> str:
    pool = [g for g in _GIVEN[_name_script(word)][gender] if g.casefold() != word.casefold()]
    first = pool[_number(key, "given", word.casefold()) % len(pool)]
    return f"{first}-{_spelled(word, key, 'given', more)}" if more else first


@lru_cache(maxsize=200_000)
def surrogate(kind: str, value: str, gender: str, key: bytes, syllables: int, more: int = 0) -> str:
    """The replacement of one entity under a key."""
    if kind == "given":
        return _given(value, gender, key, more)
    return _name(value, gender, key, syllables, more) if kind == "name" else _same_format(value, key, kind)


def entities(text: str) -> list[tuple[int, int, str, str, str]]:
    """(start, end, type, value, gender) of each entity of a text, in order."""
    found = []
    for m in _FIND.finditer(text) if _HINT.search(text) else ():
        kind = m.lastgroup if m.lastgroup in PATTERNS else "name"
        start, end = m.span("person" if kind == "name" else kind)
        found.append((start, end, kind, text[start:end], _GENDER[m["title"]] if kind == "name" else "n"))
    return found


def _one_gender(found: set[str]) -> str:
    known = found - {"n"}
    return known.pop() if len(known) == 1 else "n"


def full_names(found: list[tuple[int, int, str, str, str]]) -> dict[str, str]:
    """The gender of each full name, case-folded, among the entities of one text.

    A title without gender (Dr) leaves it to the mentions by one name, if only one person of the text bears that name.
    """
    full, alone = defaultdict(set), defaultdict(set)
    for _, _, kind, value, gender in found:
        if kind == "name":
            (full if " " in value else alone)[value.casefold()].add(gender)
    bearers = Counter(w for name in full for w in set(name.split(" ")))
    for name, genders in full.items():
        if genders == {"n"}:
            genders.update(g for w in name.split(" ") if bearers[w] == 1 for g in alone.get(w, ()))
    return {name: _one_gender(genders) for name, genders in full.items()}


def mentions(text: str, settled: dict[str, str] | None = None) -> list[tuple[int, int, str, str, str]]:
    """The entities of a text, and where its titled persons are named again without a title.

    A given name alone has the type "given". ``settled`` has genders of full names that go before the text's own. A word
    that the text also uses in small letters is a name only inside a sentence.
    """
    found = entities(text)
    values = {e[3] for e in found if e[2] == "name"}
    if not values:
        return found
    full = full_names(found) | (settled or {})
    given = {name.partition(" ")[0]: gender for name, gender in full.items()}
    families = {name.partition(" ")[2] for name in full}
    known = {w.casefold() for v in values for w in v.split(" ") if w[0] == w[0].upper()}

    def person(start: int, end: int) -> tuple[int, int, str, str, str]:
        value = text[start:end]
        name = value.casefold()
        alone = name in given and name not in families
        return start, end, "given" if alone else "name", value, given[name] if alone else full.get(name, "n")

    words = [m.span() for m in _WORD.finditer(text)]
    small = {w for a, b in words if (w := text[a:b]) == w.lower() != w.upper()}
    out, at = [], 0
    for start, end in words:
        while at < len(found) and found[at][1] <= start:
            out.append(person(*found[at][:2]) if found[at][2] == "name" else found[at])
            at += 1
        if at < len(found) and found[at][0] < end:
            continue
        if text[start:end].casefold() not in known:  # Smith's, Smith-led
            end = start + len(re.split("['-]", text[start:end])[0])
        word = text[start:end]
        if word.casefold() not in known or word[0] != word[0].upper():
            continue
        before = text[max(0, start - 4) : start].rstrip(" \"'(«„“")
        if out and out[-1][1] == start - 1 and text[start - 1] == " " and text[out[-1][0] : end].casefold() in full:
            out[-1] = person(out[-1][0], end)
        elif word.lower() not in small or before and before[-1] not in ".!?…:\n":
            out.append(person(start, end))
    return out + [person(*e[:2]) if e[2] == "name" else e for e in found[at:]]


def _collisions(names: DataFrame, key: bytes, syllables: int, more: int) -> tuple[int, int]:
    """How many replaced family names stand for several case-folded ones or are one of them, and how many replaced given names for several of one family."""

    def run(batches):
        for batch in batches:
            rows = []
            for value, gender in zip(batch.column("value").to_pylist(), batch.column("gender").to_pylist()):
                given, _, made = surrogate("name", value, gender, key, syllables, more).casefold().rpartition(" ")
                rows.append({"family": value.rpartition(" ")[2], "made": made, "given": given})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([(c, pa.string()) for c in ("family", "made", "given")]))

    made = names.mapInArrow(run, "family string, made string, given string")
    families = made.select("family", "made").distinct()
    twice = families.groupBy("made").count().filter("count > 1").count()
    real = families.select("made").join(families.select(F.col("family").alias("made")), "made", "left_semi").count()
    return twice + real, made.filter("given <> ''").groupBy("family", "given").count().filter("count > 1").count()


def pseudonymize(df: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``df`` with its personal data replaced in ``text``, and ``n_replaced`` (int).

    An entity has the same replacement in all documents under one key, and no
    other entity has it; a name is one entity in any letter case. Given and
    family names are replaced each for itself, so a person named in full, by one
    name or without a title stays the same person. Null texts stay null, texts
    without entities stay as they are.
    """

    def names(batches):
        for batch in batches:
            for rows in text_slices(batch, text):
                own = set()
                for k, t in zip(rows.column("_key").to_pylist(), rows.column(text).to_pylist()):
                    found = entities(t)
                    own |= {(k, v, g) for v, g in full_names(found).items()} | {(k, e[3].casefold(), "n") for e in found if e[2] == "name" and " " not in e[3]}
                yield pa.RecordBatch.from_pylist([{"_key": k, "value": v, "gender": g} for k, v, g in own], schema=pa.schema([("_key", pa.int64()), ("value", pa.string()), ("gender", pa.string())]))

    spark = df.sparkSession
    titled = df.select(F.xxhash64(text).alias("_key"), text).filter(F.col(text).rlike(r"\b(" + "|".join(_GENDER) + r")\b"))
    named = materialize(titled.mapInArrow(names, "_key bigint, value string, gender string"), run_folder(spark, "names"))
    male, female = (F.bool_or(F.col("gender") == g) for g in "mf")
    people = materialize(named.groupBy("value").agg(F.when(male & ~female, "m").when(female & ~male, "f").otherwise("n").alias("gender")), run_folder(spark, "people"))
    syllables, more = 3, 0
    while any(clashes := _collisions(people, key, syllables, more)):
        syllables, more = syllables + (clashes[0] > 0), more + (clashes[1] > 0)

    # Texts whose own titles tell another gender than those of all texts together.
    other = named.join(people.withColumnRenamed("gender", "settled"), "value").filter("gender <> settled").select("_key", "value", "settled").distinct()
    other = materialize(other.groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("value", "settled"))).alias("_settled")), run_folder(spark, "genders"))
    if other.isEmpty():
        rows = df.withColumn("_settled", F.lit(None).cast("map<string,string>"))
    else:
        rows = df.withColumn("_key", F.xxhash64(text)).join(other.hint("rebalance"), "_key", "left").drop("_key")
    columns = [c for c in df.columns if c not in (text, "n_replaced")]

    def replace(batches):
        for batch in batches:
            for part in text_slices(batch, text):
                out, counts = [], []
                for t, settled in zip(part.column(text).to_pylist(), part.column("_settled").to_pylist()):
                    found, pieces, at = mentions(t or "", dict(settled or ())), [], 0
                    for a, b, kind, value, gender in found:
                        pieces += [t[at:a], surrogate(kind, value, gender, key, syllables, more)]
                        at = b
                    out.append("".join([*pieces, t[at:]]) if found else t)
                    counts.append(len(found))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(out, pa.string()), pa.array(counts, pa.int32())], names=[*columns, text, "n_replaced"])

    schema = StructType([*(df.schema[c] for c in columns), StructField(text, StringType()), StructField("n_replaced", IntegerType())])
    return rows.mapInArrow(replace, schema).select(*df.columns, *([] if "n_replaced" in df.columns else ["n_replaced"]))


def private_documents(spark: SparkSession, root: str, key: bytes = b"documents") -> DataFrame:
    """Every document with its personal data and secrets replaced by surrogates."""
    return pseudonymize(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), key)
