"""Personal data replaced by pseudonyms of the same format.

Numbers and dates are permuted within their own format by a keyed Feistel network: a value splits into two
parts, and each round adds a keyed hash of one part to the other.  Equal values therefore get equal
pseudonyms in all documents, different values get different ones, and who holds the key can undo them.
E-mail addresses and secrets have no fixed format to permute, so a keyed hash names them.

Everything here runs as DataFrame operations; each match is worked on where it stands in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
SECRET_LABEL = r"(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b[\"']?\s{0,3}[=:]\s{0,3}[\"']?)"
#: Letters and digits mixed, but neither a call, nor a subscript, nor an attribute such as settings2.api_key.
SECRET_VALUE = (r"(?=[\w+/.-]*\d)(?=[\w+/.-]*[A-Za-z])(?![A-Za-z_]\w{0,29}(?:\.[A-Za-z_]\w{0,29})+(?![\w+/.-]))[\w+/.-]{8,}+(?![(\[])")
#: What counts as personal data, in the order in which they are tried.
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w][\w.+%-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "secret": rf"\bAKIA[0-9A-Z]{{16}}\b|{SECRET_LABEL}{SECRET_VALUE}[\"']?",
    "date": r"(?<![\d.-])(?:1[89]|20|21)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!-?\d)",
    "ip": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "phone": r"(?<![\d+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)|(?<![\d(-])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\d-])",
    "id_number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
#: Cards in one piece or in the usual groups.  What may follow four groups of four is a fifth group or a number of its own; ``_card_place`` decides.
CARD = (r"\d{13,19}(?!-?\d)|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3,4}(?![ .-]?\d)|(?!-?\d))|\d{4}[ -]\d{6}[ -]\d{4,5}(?!-?\d)")
#: Cards in other groups, none of which begins another match.
GROUPED = rf"\d(?:(?:[ -](?!{'|'.join([*PATTERNS.values(), CARD])}))?\d){{12,18}}(?!-?\d)"
PATTERNS["card"] = rf"(?<![\d-])(?:{CARD}|{GROUPED})"
#: No other match looks like this.
LONG_NUMBER = r"^[\d -]{13,}$"
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Every match holds one of these, and they are much cheaper to look for.
HINT = "[0-9@=:]|AKIA"
SECRET_PARTS = r"^(AKIA|.*?[=:]\s*[\"']?)([\w+/.-]+)([\"']?)$"
#: Dates are permuted among the days of 400 whole years, which are 189 * 773.
FIRST_DAY, DAYS = "1800-01-01", (189, 773)


def _keyed(key: str, *parts: Column) -> Column:
    """A keyed hash as a number below 16 ** 15."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(a: Column, b: Column, sizes: tuple[Column, Column], key: str, undo: bool = False) -> Column:
    """A keyed permutation of the pairs (a, b) with 0 <= a < sizes[0] and 0 <= b < sizes[1], as a struct."""
    def shift(part: Column, by: Column, side: str, i: Column, size: Column) -> Column:
        step = _keyed(key, F.lit(side), i, *sizes, by) % size
        return F.pmod(part - step if undo else part + step, size)

    def forwards(pair: Column, i: Column) -> Column:
        half = F.struct(shift(pair["a"], pair["b"], "a", i, sizes[0]).alias("a"), pair["b"].alias("b"))
        return F.transform(F.array(half), lambda h: F.struct(h["a"].alias("a"), shift(h["b"], h["a"], "b", i, sizes[1]).alias("b")))[0]

    def backwards(pair: Column, i: Column) -> Column:
        half = F.struct(pair["a"].alias("a"), shift(pair["b"], pair["a"], "b", i, sizes[1]).alias("b"))
        return F.transform(F.array(half), lambda h: F.struct(shift(h["a"], h["b"], "a", i, sizes[0]).alias("a"), h["b"].alias("b")))[0]

    rounds = F.sequence(F.lit(ROUNDS), F.lit(1), F.lit(-1)) if undo else F.sequence(F.lit(1), F.lit(ROUNDS))
    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(rounds, start, backwards if undo else forwards)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def permute_digits(digits: Column, key: str, undo: bool = False) -> Column:
    """A string of 2 to 20 digits permuted among those of its length."""
    length = F.length(digits)
    left = F.floor(length / 2).cast("int")
    sizes = (F.pow(F.lit(10), left).cast("long"), F.pow(F.lit(10), length - left).cast("long"))
    pair = permute(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, length), sizes, key, undo)
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["a"].cast("string"), left, "0"),
                                                         F.lpad(p["b"].cast("string"), length - left, "0")))[0]


def _check_sum(digits: Column) -> Column:
    """The sum that makes a card number valid if its last digit brings it to 0 modulo 10; ``digits`` lack that one."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, F.floor(digit / 5).cast("int") + digit * 2 % 10).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _card_place(digits: Column, value: Column, valid_cards: bool) -> Column:
    """(start, length) of the valid card number within the digits of a match; if there is none, null or all digits."""
    def valid(place: Column) -> Column:
        number = F.substring(digits, place["start"], place["length"])
        return (_check_sum(F.substring(number, F.lit(1), place["length"] - 1)) + F.substring(number, -1, 1).cast("int")) % 10 == 0

    def places(*pairs: tuple[int, Column]) -> Column:
        return F.array(*[F.struct(F.lit(start).alias("start"), length.cast("int").alias("length")) for start, length in pairs])

    length = F.length(digits)
    tried = (F.when(value.rlike(r"^(?:\d{4}[ -]){4}\d{3}$"), places((1, F.lit(16)), (1, length)))
             .when(value.rlike(r"^(?:\d{4}[ -]){4}\d{4}$"), places((1, F.lit(16)), (5, F.lit(16))))
             .otherwise(places((1, length))))
    found = F.get(F.filter(tried, valid), F.lit(0))
    return found if valid_cards else F.coalesce(found, places((1, length))[0])


def _card(digits: Column, key: str, undo: bool) -> Column:
    """All digits but the last are permuted; the last follows, so a valid number stays valid."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    return F.transform(F.array(permute_digits(body, key, undo)), lambda new: F.concat(
        new, F.pmod(F.substring(digits, -1, 1).cast("int") + _check_sum(body) - _check_sum(new), F.lit(10)).cast("string")))[0]


def _hidden_card(value: Column, key: str, undo: bool, valid_cards: bool) -> Column:
    """``value`` with the card number in it permuted, or as it is if it holds none."""
    digits = _digits(value)

    def hide(place: Column) -> Column:
        end = place["start"] + place["length"]
        new = F.concat(F.substring(digits, F.lit(1), place["start"] - 1), _card(F.substring(digits, place["start"], place["length"]), key, undo),
                       F.substring(digits, end, F.length(digits)))
        return F.when(place.isNotNull(), _with_digits(value, new)).otherwise(value)
    return F.transform(F.array(_card_place(digits, value, valid_cards)), hide)[0]


def _with_digits(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order; everything else stays where it is."""
    def pick(char: Column, i: Column) -> Column:
        return F.when(char.rlike("[0-9]"), F.substring(digits, F.length(_digits(F.substring(text, F.lit(1), i + 1))), F.lit(1))).otherwise(char)
    return F.array_join(F.transform(F.split(text, ""), pick), "")


def _name(text: Column, key: str, length: Column) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{key}:name:"), text), 256)
    return F.substring(F.repeat(digest, F.ceil(length / 64).cast("int")), F.lit(1), length)


def pseudonym(value: Column, key: str, undo: bool = False, valid_cards: bool = False) -> Column:
    """The pseudonym of one match of ``PATTERNS``.  With ``undo``, dates and numbers are turned back."""
    email = F.concat(_name(F.lower(value), key, F.lit(12)), F.lit("@"),
                     _name(F.lower(F.substring_index(value, "@", -1)), key, F.lit(8)), F.lit(".invalid"))
    label, secret = F.regexp_extract(value, SECRET_PARTS, 1), F.regexp_extract(value, SECRET_PARTS, 2)
    name = _name(secret, key, F.length(secret))
    hidden = F.concat(label, F.when(label == "AKIA", F.upper(name)).otherwise(name), F.regexp_extract(value, SECRET_PARTS, 3))
    day = F.datediff(value.cast("date"), F.lit(FIRST_DAY).cast("date"))
    moved = permute(F.floor(day / DAYS[1]), day % DAYS[1], (F.lit(DAYS[0]), F.lit(DAYS[1])), key, undo)
    date = F.transform(F.array(moved), lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * DAYS[1] + p["b"]).cast("int")).cast("string"))[0]
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    hosts = permute(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (F.lit(65536), F.lit(65536)), key, undo)
    ip = F.transform(F.array(hosts), lambda p: F.concat_ws(".", *[x.cast("string") for x in (
        F.shiftright(p["a"], 8), p["a"] % 256, F.shiftright(p["b"], 8), p["b"] % 256)]))[0]
    country = F.regexp_extract(value, r"^\+\d+(?=[ .(-])", 0)
    number = F.substring(value, F.length(country) + 1, F.length(value))
    return (F.when(value.contains("@") & ~value.rlike("[=:]"), email)
            .when(value.rlike(r"^AKIA|[=:]"), hidden)
            .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), F.coalesce(date, value))
            .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), ip)
            .when(value.rlike(LONG_NUMBER), _hidden_card(value, key, undo, valid_cards))
            .otherwise(F.concat(country, _with_digits(number, permute_digits(_digits(number), key, undo)))))


def pseudonymise(docs: DataFrame, key: str, undo: bool = False, valid_cards: bool = False) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and their number in a new column ``replaced``.

    ``key`` decides the pseudonyms; keep it secret and use the same one wherever equal values are to stay linked.
    With ``valid_cards``, long numbers whose check digit is wrong are no cards and stay as they are; undo with the same setting.
    A null text stays null with 0 replaced, and so does any text without matches.  All other columns stay as they are,
    except one called ``replaced``, which is overwritten.
    """
    text = F.col("text")
    hinted = text.rlike(HINT)
    new = F.zip_with(F.split(text, ANY, -1), F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda m: pseudonym(m, key, undo, valid_cards)),
                     lambda between, name: F.concat(between, F.coalesce(name, F.lit(""))))
    personal = F.filter(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda m: ~m.rlike(LONG_NUMBER) | _card_place(_digits(m), m, True).isNotNull())
    count = F.when(hinted, F.size(personal) if valid_cards else F.regexp_count(text, F.lit(ANY))).otherwise(0)
    return (docs.withColumns({"replaced": F.coalesce(count, F.lit(0)), "text": F.when(hinted, F.array_join(new, "")).otherwise(text)}))
