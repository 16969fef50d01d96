"""Replace personal data by surrogates of the same type and form.

A surrogate depends on a secret key and the original alone, so the same person
or number reads the same in all documents.  Surrogates are checked against
each other and against all originals, and drawn again until they are distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.names import GIVEN_NAMES
from tallyloom.sources.storage import discard, materialize

TITLES = ("Mr", "Mrs", "Ms", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Господин", "Госпожа")


def _any_of(words: list[str]) -> str:
    """A regular expression for any of the words; words that begin alike share that part, so each letter is read once."""
    rest: dict[str, list[str]] = {}
    for word in filter(None, words):
        rest.setdefault(word[0], []).append(word[1:])
    return f"(?:{'|'.join(c + _any_of(r) for c, r in rest.items())}){'?' * ('' in words)}" if rest else ""


_END = r"(?!\p{L})"
_GIVEN = _any_of([n for names in GIVEN_NAMES.values() for n in names]) + _END
_TITLE = f"(?:{'|'.join(TITLES)})"
_WORD = rf"(?!{_TITLE}{_END})\p{{Lu}}(?:['’]\p{{Lu}})?\p{{L}}{{1,30}}(?:-\p{{Lu}}\p{{L}}{{1,30}}){{0,2}}{_END}"
_INITIAL = r"\p{Lu}\."
# A full name: up to four words after a title, or a listed given name, perhaps more of them or initials, and a surname.
NAME = (rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?<=(?<!\p{{L}}){_TITLE}\.?\s)(?:{_INITIAL}\s){{0,2}}{_WORD}(?:\s(?:{_INITIAL}\s)?{_WORD}){{0,3}}"
        rf"|{_GIVEN}(?:-{_GIVEN})?(?:\s(?:{_GIVEN}|{_INITIAL})){{0,2}}\s{_WORD})")
_NOT_IPV4 = r"(?!(?:\d{1,3}\.){3}\d)"
_YEAR = r"(?:19|20)\d\d"
# Numbers that name a person or an account; dates, amounts, measured values and lists of numbers have none of these forms.
NUMBERS = (
    rf"\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{1,4}}(?:[ .-]?{_NOT_IPV4}\d{{2,4}}){{1,4}}",  # phone with its country code
    r"\(\d{2,5}\) ?\d{3,4}[ .-]?\d{3,4}",  # phone with an area code in brackets
    r"\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}|0\d{2,4}[ /-]\d{5,8}|0[1-9](?: \d\d){4}(?! ?\d)",  # phone within a country
    r"\d{3}-\d\d-\d{4}",  # social security number
    rf"(?<!\d{{4}}[ -])(?!(?:{_YEAR}[ -]){{3}}{_YEAR})[2-6]\d{{3}}(?:[ -]\d{{4}}){{3}}(?![ -]\d{{4}}(?!\d))",  # card in groups of four
    r"3[47]\d\d[ -]\d{6}[ -]\d{5}",  # card in groups of four, six and five
    # Any other long number without gaps, but for compact times, decimals and the last part of a UUID.
    rf"(?<!\d[.,])(?<![0-9a-f]{{4}}-)(?!{_YEAR}[01]\d[0-3]\d[0-2]\d[0-5]\d[0-5]\d(?!\d))\d{{9,19}}(?![.,]?\d)",
)
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?<=password=)[^\s\"']{4,64}|(?<=[\"'])[0-9a-fA-F]{32,64}(?=[\"'])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "number": rf"(?=[+(\d])(?<![\p{{L}}\p{{N}}])(?:{'|'.join(NUMBERS)})(?![\p{{L}}\p{{N}}])",
}
PLAIN = "|".join(f"(?:{p})" for p in PATTERNS.values())
_HEX = (("0123456789", r"\d"), ("abcdef", "a-f"), ("ABCDEF", "A-F"))
_SETS = (("0123456789", r"\d"), ("abcdefghijklmnopqrstuvwxyz", r"[a-z]"), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"[A-Z]"),
         ("абвгдежзиклмнопрстуфхцчшэюя", r"\p{IsCyrillic}&&\p{Ll}"), ("АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", r"\p{IsCyrillic}&&\p{Lu}"),
         ("αβγδεζηθικλμνξοπρστυφχψω", r"\p{IsGreek}&&\p{Ll}"), ("ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", r"\p{IsGreek}&&\p{Lu}"),
         ("àáâèéêìíîòóôùúûäöüñç", r"\p{Ll}"), ("ÀÁÂÈÉÊÌÍÎÒÓÔÙÚÛÄÖÜÑÇ", r"\p{Lu}"))

# Invented names: syllables and an ending that fits script and gender; None where the form of the original tells the gender.
_SYLLABLES = {
    "latin": "bar bel ber cal cor dal del den dor fal fen gar gel hal har kel kor lan lem lin lor mar mel mir nal nor pel per ral ren "
             "ros sal sel sten tal tel tor val ver vin wal wen wil".split(),
    "cyrillic": "бар бел бор вал вел вер гар гор дан дар дол зар зор кал кор лан лем лор мал мар мел мир нар нор пал пол рал род сав сел "
                "тал тар тим тор фел".split(),
    "greek": "βαλ βελ γαλ γερ δαλ δερ ζαρ θαλ θερ καλ καρ κορ λαμ λερ μαλ μαρ μελ νερ νικ παλ παρ πελ ραν σαλ σερ ταλ ταρ τερ φαλ φιλ χαρ".split(),
}
_ENDINGS = {
    "female latin": "a ia ina ella ette ine".split(), "male latin": "o an in on us ert".split(), "latin": "son ton ley man well er ing ard".split(),
    "female cyrillic": "а ия ина ана".split(), "male cyrillic": "ий ан ин ей".split(),
    "female surname cyrillic": "ова ева ина".split(), "cyrillic": "ов ев ин енко".split(),
    "female greek": "ία ίνα ούλα".split(), "male greek": "ιος ίας άνος".split(),
    "female surname greek": "οπούλου ίδου άκη".split(), "greek": "όπουλος ίδης άκης".split(),
}
_FEMALE_SURNAMES = {"cyrillic": "(?:[оеё]ва|ина|ая)$", "greek": "(?:ου|άκη)$"}


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with surrogates, and n_replaced, for every row of ``docs`` (doc_id, text; others are ignored).

    Finds e-mail addresses, credentials, IPv4 addresses, phone, card and other
    long numbers, and full names after a title or with a listed given name; each
word of a name is replaced wherever the same text mentions it again.  Names
    become invented ones of the same script, gender, case and number of parts.
    In the rest, digits, letters of each script and case, and punctuation keep
    their places; octets stay valid.  Dates and lists of numbers stay.  Null and empty texts are
    returned as they are.  Texts without personal data never leave their task.
    """
    names = F.regexp_extract_all("text", F.lit(f"{PLAIN}|({NAME})"), F.lit(1))  # empty for what is no name
    rows = docs.select(F.col("doc_id").cast("long"), "text").withColumn("_names", names)
    words = F.flatten(F.transform("_names", lambda n: F.split(n, r"\s")))
    words = F.array_distinct(F.filter(words, lambda w: ~F.rlike(w, F.lit(f"^(?:{_INITIAL})?$"))))
    # In falling order "Smith-Jones" is tried before "Smith".
    again = F.concat(F.lit(rf"{PLAIN}|(?<!\p{{L}})(?:"), F.array_join(F.sort_array(words, asc=False), "|"), F.lit(f"){_END}"))
    hit = rows.where(F.size("_names") > 0).withColumn("_any", F.when(F.size(words) > 0, again).otherwise(PLAIN))
    hit = hit.withColumn("_found", F.regexp_extract_all("text", F.col("_any"), F.lit(0)))
    hit = materialize(hit.select("doc_id", "text", "_any", "_found").withColumn("_row", F.monotonically_increasing_id()))
    held = hit.select("_row", F.explode(F.array_distinct("_found")).alias("value"))
    table = surrogates(held.select("value").distinct(), key)
    known = held.join(table, "value").groupBy("_row").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_new"))
    pieces = F.split("text", F.col("_any"), -1)
    changed = F.transform("_found", lambda v, i: F.concat(F.element_at("_new", v), F.get(F.col("_pieces"), i + 1)))
    done = hit.join(known, "_row").withColumn("_pieces", pieces).select(
        "doc_id", F.concat(F.get("_pieces", F.lit(0)), F.array_join(changed, "")).alias("text"), F.size("_found").alias("n_replaced"))
    return rows.where(F.coalesce(F.size("_names"), F.lit(0)) <= 0).select("doc_id", "text", F.lit(0).alias("n_replaced")).union(done)


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for distinct values; no surrogate occurs twice or equals any of the values."""
    left = materialize(values.select("value", F.lit(0).alias("attempt")))
    values, done = left, []
    while not left.isEmpty():
        drawn = materialize(left.withColumn("surrogate", _draw(F.col("value"), F.col("attempt"), key)))
        taken = reduce(DataFrame.union, [values.select(F.col("value").alias("surrogate")), *[d.select("surrogate") for d in done]])
        first = drawn.groupBy("surrogate").agg(F.min("value").alias("value")).join(taken, "surrogate", "left_anti")
        won = materialize(first.select("value", "surrogate"))
        done.append(won)
        following = materialize(drawn.join(won, "value", "left_anti").select("value", (F.col("attempt") + 1).alias("attempt")))
        discard(drawn, *([left] if left is not values else []))
        left = following
    return reduce(DataFrame.union, done) if done else values.select("value", F.col("value").alias("surrogate"))


def _draw(value: Column, attempt: Column, key: str) -> Column:
    seed = F.sha2(F.concat_ws("\n", F.lit(key), value, attempt.cast("string")), 256)

    def spelled(text: Column, kept: Column, sets=_SETS) -> Column:
        def letter(c, i):
            out = F.when(i < kept, c)
            for letters, kind in sets:
                at = F.pmod(F.xxhash64(seed, i), F.lit(len(letters))).cast("int") + 1
                out = out.when(F.rlike(c, F.lit(f"^[{kind}]$")), F.substring(F.lit(letters), at, F.lit(1)))
            return out.otherwise(c)
        return F.array_join(F.transform(F.split(text, ""), letter), "")

    octets = F.concat_ws(".", *[(F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(254)) + 1).cast("string") for i in range(4)])
    domain = F.regexp_extract(value, r"(\.[^.]*)$", 1)  # the top-level domain stays
    # Country codes and the marks by which credentials are known stay.
    kept = F.length(F.regexp_extract(value, r"^(\+\d{1,3}(?=[ (])|AKIA)?", 0))
    out = F.when(F.contains(value, F.lit("@")), F.concat(spelled(F.regexp_replace(value, r"\.[^.]*$", ""), F.lit(0)), domain))
    out = out.when(F.rlike(value, F.lit(r"^(\d{1,3}\.){3}\d{1,3}$")), octets)
    out = out.when(F.rlike(value, F.lit(r"^(?=.*[a-fA-F])(?=.*\d)[0-9a-fA-F]{8,64}$")), spelled(value, F.lit(0), _HEX))
    for script, invented in _invented_names(value, attempt, seed).items():
        is_name = F.rlike(value, F.lit(rf"^(?!AKIA[A-Z]{{16}}$)(?=\p{{Is{script.title()}}})\p{{Lu}}['’\p{{L}}-]+$"))
        out = out.when(is_name, F.when(value == F.upper(value), F.upper(invented)).otherwise(invented))
    return out.otherwise(spelled(value, kept))


def _invented_names(value: Column, attempt: Column, seed: Column) -> dict[str, Column]:
    """By script, ``value`` with each of its parts of two or more letters replaced by an invented name.

    A name gets another syllable with each attempt, so that there are always enough.
    """
    def pick(words: list[str], *at: Column) -> Column:
        return F.element_at(F.array(*map(F.lit, words)), F.pmod(F.xxhash64(seed, *at), F.lit(len(words))).cast("int") + 1)

    def name(script: str, i: Column) -> Column:
        ending = pick(_ENDINGS[script], i)
        if script in _FEMALE_SURNAMES:
            ending = F.when(F.rlike(value, F.lit(_FEMALE_SURNAMES[script])), pick(_ENDINGS[f"female surname {script}"], i)).otherwise(ending)
        for kind, names in GIVEN_NAMES.items():
            if kind.endswith(script):
                ending = F.when(F.split(value, "-")[0].isin(*names), pick(_ENDINGS[kind], i)).otherwise(ending)
        syllables = F.transform(F.sequence(F.lit(0), attempt + 1), lambda j: pick(_SYLLABLES[script], i, j))
        return F.initcap(F.concat(F.array_join(syllables, ""), ending))

    parts = F.split(value, "(?<=[-'’])|(?=[-'’])")
    return {script: F.array_join(F.transform(parts, lambda p, i: F.when(F.length(p) > 1, name(script, i)).otherwise(p)), "")
            for script in _SYLLABLES}
