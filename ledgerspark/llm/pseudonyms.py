"""Personal data replaced by pseudonyms of the same format.

Card and phone numbers, IBANs, national ids (United States, France, Spain), IP
addresses and dates are found by pattern and validated where they can be (check
digits, octets, calendar). A keyed Feistel network permutes
each value within its own format, so a card number becomes another valid card
number and a date another date, and equal values get equal pseudonyms in all
documents. An e-mail address becomes a numbered address.

Everything here is DataFrame expressions, evaluated inside the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_EMAIL = r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
_COUNTRY_CODE = "(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
_DATE = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}(?:/[0-9]{1,2}/|\.[0-9]{1,2}\.|-[0-9]{1,2}-)[0-9]{4}"
_PHONE = "|".join([
    r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    r"(?:\+|00)1(?:[ .-]?\(?[0-9]\)?){10}(?![0-9A-Za-z])",  # these three have numbers of one length
    r"(?:\+|00)3[34](?:[ .-]?[0-9]){9}(?![0-9A-Za-z])",
    rf"(?:\+|00)[1-9](?:(?: ?[/-] ?|[ .])?(?!(?:{_DATE})(?![0-9]))\(?[0-9]\)?){{7,14}}",
    r"0[1-9](?:[ .-]?[0-9]{2}){4}",  # 01 42 68 53 00
    r"[6-9][0-9]{2}(?:-[0-9]{3}-[0-9]{3}|(?:[ -][0-9]{2}){3})",  # 612-345-678, 612 34 56 78
    # 030 1234567, 0171/1234567, (089) 12 34 56
    r"(?:\(0[1-9][0-9]{1,4}\) ?|0[1-9][0-9]{1,4}(?: ?[/-] ?| ))(?:[0-9]{5,9}|[0-9]{2,4}(?:[ -][0-9]{2,4}){1,3})",
])
# 612 345 678 is written like an amount of money, so it needs a word before it that tells a phone number.
_SPACED_PHONE = "[6-9][0-9]{2} [0-9]{3} [0-9]{3}"
_PHONE_WORDS = ("tel|tél|telf|tfno|tlf|telefon|telefono|teléfono|telephone|téléphone|phone|mobil|mobile|movil|móvil|portable|handy|"
                "fax|whatsapp|call|llame|llamar|appeler|anrufen")
_AFTER_PHONE_WORD = rf"(?<=(?<!\p{{L}})(?i:{_PHONE_WORDS})(?: (?:al|au|is|es|est|ist|unter))?[ .:=]{{1,3}})"
_ADDRESS = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
_CARD = r"[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
# Countries by the length of their IBANs.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU", 31: "MT|SC", 32: "LC", 33: "RU"}
# Those whose account numbers have digits only.
_DIGIT_IBANS = set("AE AT BA BE BI CZ DE DK EE EG ES FI FO GL HR HU IL IS LT LY ME NO PL PT RS SD SE SI SK ST TL TN VA XK".split())


def _iban_shape(country: str, length: int) -> str:
    mark = "[0-9]" if country in _DIGIT_IBANS else "[A-Z0-9]"
    return f"{country}[0-9]{{2}}(?:[ -]?{mark}){{{length - 4}}}"


_IBAN = "|".join(_iban_shape(country, length) for length, countries in _IBAN_LENGTHS.items() for country in countries.split("|"))
_US_ID = r"(?!000|666|9)[0-9]{3}(?:-(?!00)[0-9]{2}-| (?!00)[0-9]{2} )(?!0000)[0-9]{4}"
_FRENCH_ID = r"[12] ?[0-9]{2} ?(?:0[1-9]|1[0-2]) ?(?:[0-9]{2}|2[AB]) ?[0-9]{3} ?[0-9]{3} ?[0-9]{2}"
_SPANISH_ID = r"(?:[0-9]{8}|[XYZ]-?[0-9]{7})[ -]?[A-Z]"
_SPANISH_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
_ANY = (rf"{_EMAIL}|(?<![0-9A-Za-z.])(?=[0-9A-Z+(])(?:{_IBAN}|{_US_ID}|{_FRENCH_ID}|{_SPANISH_ID}|{_DATE}|{_ADDRESS}|{_CARD}|{_PHONE}|"
        rf"{_AFTER_PHONE_WORD}{_SPACED_PHONE})"
        r"(?![0-9A-Za-z])")
_FIRST_DAY, _ROOT_DAYS = "1900-01-01", 270  # 270 x 270 days, to August 2099; other dates are left as they are


def permuted(value: Column, high: Column, low: Column, key: str) -> Column:
    """A keyed permutation of 0..high*low-1 applied to ``value``.

    The two digits of the value in the mixed base (high, low) take turns:
    each is shifted by a keyed hash of the other.
    """

    def shift(digit: Column, turn: Column, modulus: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), turn, high, low, digit), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % modulus

    def step(x: Column, turn: Column) -> Column:
        return F.when(turn % 2 == 0, F.struct(((x.a + shift(x.b, turn, high)) % high).alias("a"), x.b.alias("b"))).otherwise(
            F.struct(x.a.alias("a"), ((x.b + shift(x.a, turn, low)) % low).alias("b")))

    start = F.struct(((value - value % low) / low).cast("long").alias("a"), (value % low).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda x: x.a * low + x.b)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _permuted_digits(digits: Column, key: str) -> Column:
    """Up to 18 digits, permuted among the strings of their length; none stay none."""
    half = F.floor(F.length(digits) / 2)
    power = [F.pow(F.lit(10.0), n).cast("long") for n in (half, F.length(digits) - half)]
    other = F.lpad(permuted(digits.cast("long"), *power, key).cast("string"), F.length(digits), "0")
    return F.when(F.length(digits) > 0, other).otherwise(digits)


def _in_format(value: Column, digits: Column) -> Column:
    """``digits`` put in place of the digits of ``value``, one by one."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def put(done: Column, mark: Column) -> Column:
        is_digit = mark.rlike("[0-9]")
        return F.struct(F.concat(done.text, F.when(is_digit, F.substring(digits, done.used + 1, F.lit(1))).otherwise(mark)).alias("text"),
                        (done.used + is_digit.cast("int")).alias("used"))

    return F.aggregate(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), start, put, lambda done: done.text)


def _check_digit(digits: Column) -> Column:
    """The Luhn check digit that belongs after ``digits``."""
    each = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("."), F.lit(0)), lambda d, i: F.when(
        i % 2 == 0, F.floor(d.cast("int") / 5) + d.cast("int") * 2 % 10).otherwise(d.cast("int")).cast("int"))
    return ((10 - F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10) % 10).cast("string")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body, check = F.substring(digits, F.lit(1), F.length(digits) - 1), F.right(digits, F.lit(1))
    other = _permuted_digits(body, key)
    return F.when(_check_digit(body) == check, _in_format(value, F.concat(other, _check_digit(other))))


def _phone(value: Column, key: str) -> Column:
    """The country code and a leading 0 stay, the digits after them are permuted."""
    number = F.regexp_replace(value, "[^0-9+]", "")
    prefix = F.regexp_extract(number, rf"^(?:(?:\+|00){_COUNTRY_CODE})?0?", 0)
    rest = F.substring(number, F.length(prefix) + 1, F.length(number))
    return _in_format(value, F.concat(_digits(prefix), _permuted_digits(rest, key)))


def _iban_remainder(account: Column, country: Column, check: Column) -> Column:
    """The remainder by 97 that is 1 for a valid IBAN; letters count from 10."""
    marks = F.regexp_extract_all(F.concat(account, country, check), F.lit("."), F.lit(0))
    numbers = F.transform(marks, lambda m: F.conv(m, 36, 10).cast("int"))
    return F.aggregate(numbers, F.lit(0), lambda a, n: (a * F.when(n > 9, 100).otherwise(10) + n) % 97)


def _iban(value: Column, key: str) -> Column:
    """The digits of the account are permuted in two halves; letters stay."""
    plain = F.regexp_replace(value, "[ -]", "")
    country, check, account = F.left(plain, F.lit(2)), F.substring(plain, 3, 2), F.substring(plain, 5, 40)
    digits = _digits(account)
    half = F.floor(F.length(digits) / 2).cast("int")
    other = F.concat(_permuted_digits(F.left(digits, half), key), _permuted_digits(F.substring(digits, half + 1, F.length(digits)), key))
    new_check = F.lpad((98 - _iban_remainder(_in_format(account, other), country, F.lit("00"))).cast("string"), 2, "0")
    return F.when(_iban_remainder(account, country, check) == 1, _in_format(value, F.concat(new_check, other)))


def _us_id(value: Column, key: str) -> Column:
    """Permuted among the numbers that can be issued: no part is 0, and the
    first is neither 666 nor over 899."""
    digits = _digits(value)
    area, group, serial = (F.substring(digits, at, n).cast("long") for at, n in ((1, 3), (4, 2), (6, 4)))
    rank = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1
    other = permuted(rank, F.lit(898 * 99), F.lit(9999), key)
    first = F.floor(other / (99 * 9999)) + 1
    parts = ((first + (first >= 666).cast("int"), 3), (F.floor(other / 9999) % 99 + 1, 2), (other % 9999 + 1, 4))
    return _in_format(value, F.concat(*[F.lpad(part.cast("string"), n, "0") for part, n in parts]))


def _french_id(value: Column, key: str) -> Column:
    """Month of birth, place and number are permuted; the first digit and the department stay."""
    plain = F.regexp_replace(value, " ", "")

    def check(body: Column) -> Column:
        number = F.regexp_replace(F.regexp_replace(body, "2A", "19"), "2B", "18").cast("long")
        return F.lpad((97 - number % 97).cast("string"), 2, "0")

    month = F.substring(plain, 2, 2).cast("long") * 12 + F.substring(plain, 4, 2).cast("long") - 1
    other = permuted(month * 1_000_000 + F.substring(plain, 8, 6).cast("long"), F.lit(1200), F.lit(1_000_000), key)
    born = F.floor(other / 1_000_000)
    body = F.concat(F.left(plain, F.lit(1)), F.lpad(F.floor(born / 12).cast("string"), 2, "0"), F.lpad((born % 12 + 1).cast("string"), 2, "0"),
                    F.substring(plain, 6, 2), F.lpad((other % 1_000_000).cast("string"), 6, "0"))
    return F.when(check(F.left(plain, F.lit(13))) == F.right(plain, F.lit(2)), _in_format(value, _digits(F.concat(body, check(body)))))


def _spanish_id(value: Column, key: str) -> Column:
    """The digits are permuted and get their check letter; a first letter stays."""
    first = F.translate(F.regexp_extract(value, "^[XYZ]", 0), "XYZ", "012")

    def letter(digits: Column) -> Column:
        return F.substring(F.lit(_SPANISH_LETTERS), (F.concat(first, digits).cast("long") % 23 + 1).cast("int"), F.lit(1))

    other = _permuted_digits(_digits(value), key)
    body = F.left(value, F.length(value) - 1)
    return F.when(letter(_digits(value)) == F.right(value, F.lit(1)), F.concat(_in_format(body, other), letter(other)))


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, "[.]"), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda a, o: a * 256 + o)
    other = permuted(number, F.lit(65536), F.lit(65536), key)
    written = F.concat_ws(".", *[F.shiftright(other, 8 * i).bitwiseAND(F.lit(255)).cast("string") for i in (3, 2, 1, 0)])
    return F.when(F.array_max(octets) < 256, written).otherwise(value)


def _date(value: Column, key: str) -> Column:
    size = F.lit(_ROOT_DAYS)

    def moved(pattern: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(_FIRST_DAY).cast("date"))
        other = F.date_add(F.lit(_FIRST_DAY).cast("date"), permuted(day.cast("long"), size, size, key).cast("int"))
        return F.when(day.between(0, _ROOT_DAYS**2 - 1), F.date_format(other, pattern))

    return F.coalesce(*[F.when(value.rlike(shape), moved(pattern)) for shape, pattern in (
        ("^....-..-..$", "yyyy-MM-dd"), ("^....-", "yyyy-M-d"),
        ("^../../", "dd/MM/yyyy"), ("^../../", "MM/dd/yyyy"), ("^..?/", "d/M/yyyy"), ("^..?/", "M/d/yyyy"),
        ("^..-..-", "dd-MM-yyyy"), ("^..-..-", "MM-dd-yyyy"), ("^..?-", "d-M-yyyy"), ("^..?-", "M-d-yyyy"),
        (r"^..\...\.", "dd.MM.yyyy"), (r"^..?\.", "d.M.yyyy"))], value)


def _email(value: Column, key: str) -> Column:
    """A numbered address; equal addresses get equal numbers."""
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(key), F.lower(value)), 256), 1, 12), 16, 10)
    return F.concat(F.lit("user"), number, F.lit("@example.com"))


def pseudonymized(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (doc_id, text) with personal data replaced, and ``n_replaced``.

    Values that fail their check (a card number with a wrong check digit, an
    address part over 255, no such day) are not personal data and stay. So do
    nine digits in groups of three, unless a word such as "tel" stands before them. The
    same ``key`` always gives the same pseudonyms. A null text stays null with
    0 replacements; other columns are left out.
    """

    def pseudonym(value: Column) -> Column:
        kinds = ((_IBAN, _iban), (_US_ID, _us_id), (_FRENCH_ID, _french_id), (_SPANISH_ID, _spanish_id), (_CARD, _card),
                 (f"{_PHONE}|{_SPACED_PHONE}", _phone))
        return (F.when(value.contains("@"), _email(value, key))
                .when(value.rlike(f"^(?:{_DATE})$"), _date(value, key))
                .when(value.rlike(f"^(?:{_ADDRESS})$"), _address(value, key))
                .otherwise(F.coalesce(*[F.when(value.rlike(f"^(?:{shape})$"), kind(value, key)) for shape, kind in kinds], value)))

    found = docs.select("doc_id", "text", F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)).alias("found"))
    paired = found.select("doc_id", "text", "found", F.transform("found", pseudonym).alias("new"))
    between = F.split("text", _ANY, -1)
    text = F.array_join(F.zip_with(between, "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x))
    return paired.select("doc_id", F.when(F.size("found") > 0, text).otherwise(F.col("text")).alias("text"),
                         F.when(F.col("text").isNull(), 0).otherwise(changed).cast("long").alias("n_replaced"))
