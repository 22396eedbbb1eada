"""Parse free-text answers as natural-language amounts, which the billing rule does not attempt.

An answer is parsed only if it matches in full. It may contain an amount of one or two terms, each a number with its
own measure, optionally surrounded by courtesy phrases and ripeness or size preferences. Any other word or number could
change the meaning, so such answers are left unparsed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse.form import HALF_WORD
from packhouse.functions import ColumnOrName
from packhouse.functions.cells import normalise_text
from packhouse.functions.product_names import tokenise_name, singularise

# Portuguese number words (1 to 19, the tens from 20 and the hundreds), plus fraction symbols and words.
_UNITS = """um|uma dois|duas tres quatro cinco seis sete oito nove dez
    onze doze treze catorze|quatorze quinze dezesseis dezessete dezoito dezenove"""
_TENS = "vinte trinta quarenta cinquenta sessenta setenta oitenta noventa"
_HUNDREDS = "cem|cento duzentos trezentos quatrocentos quinhentos seiscentos setecentos oitocentos novecentos"
_NUMBER_WORDS = {
    word: str(number * multiplier)
    for series, start, multiplier in (
        (_UNITS, 1, 1),
        (_TENS, 2, 10),
        (_HUNDREDS, 1, 100),
    )
    for number, spellings in enumerate(series.split(), start)
    for word in spellings.split("|")
}
_FRACTIONS = {
    " ?¼": " 1/4",
    " ?½": " 1/2",
    " ?¾": " 3/4",
    r"(?<=\d) tercos?\b": "/3",
    r"(?<=\d) quartos?\b": "/4",
}

COUNT, MASS, VOLUME = "count", "mass", "volume"

# Pack types, and the subset that contains exactly one piece, such as a head of lettuce.
_PACKS = (
    "bandeja",
    "cabeca",
    "cacho",
    "caixa",
    "garrafa",
    "maco",
    "molho",
    "pacote",
    "pe",
    "penca",
    "pote",
    "saco",
)
_SINGLE_PACKS = ("cabeca", "pe")

# Maps each measure to its dimension and size in pieces, grams or millilitres. Each pack type is its own dimension.
_MEASURES = {
    "un|unid|unidade": (COUNT, 1),
    "dz|duzia": (COUNT, 12),
    "g|gr|grama": (MASS, 1),
    "kg|quilo|kilo": (MASS, 1000),
    "ml": (VOLUME, 1),
    "l|litro": (VOLUME, 1000),
    **{pack: (pack, 1) for pack in _PACKS},
}

# Placeholders for the item's product and its header-specific unit. Normalised text is lowercase, so they can't collide.
_PRODUCT, _OWN_UNIT = "P", "U"

# A point before three digits is a thousands separator, except before measures that scales print with three decimals.
_THOUSANDS_SEPARATOR = (
    r"(?<=(?<![\d.,])[1-9]\d{0,2})\.(?=\d{3}(?!\d| ?(?:kg|quilo|kilo|l)))"
)
_NUMBER = r"1/[234]|2/3|3/4|\d++(?:\.\d++)?"
MEASURE_WORD = "|".join(_MEASURES)
_MEASURE = rf"({MEASURE_WORD})s?\b"
_TERM = rf"({_NUMBER})(?: ?(?:de )?(?:{_MEASURE}|{_OWN_UNIT}))?"
_AMOUNT = rf"\A{_TERM}(?:( ?x ?| de | e | ou | a | ){_TERM})?\z"

# Filler allowed around an amount: courtesy phrases, lead-in words and preferences such as "não muito maduros".
_COURTESY = r"por favor|obrigad[ao]|grat[ao]|hoje|[dn]?es[st]a (?:vez|semana)"
_LEAD_IN = "eu|quero|queria|gostaria de|mand[ae]r?|so|apenas|somente|uns|umas|sim"
_QUALITY = "(?:madur|graud|miud|pequen|medi|fresc|bonit|maci|verdinh|madurinh)[ao]s?|(?:verde|grande|firme|mole)s?"
_PREFERENCE = (
    rf"(?:(?:nao|nada|sem)(?: mand[ae]r?| quero)?(?: {_PRODUCT})? )?"
    rf"(?:(?:de preferencia|d[aeo]s?|[ao]s?|bem|muito|mais|menos|tao|{HALF_WORD}) ){{0,4}}(?:{_QUALITY})"
)
_SEPARATOR = r"""[ ,;.!"()\p{So}\p{Sk}]"""

# Full-match patterns for answers that only decline or only request an item.
_COURTESY_FILLER = rf"(?:{_SEPARATOR}|\b(?:{_COURTESY})\b)*+"
_REFUSAL = (
    rf"\A{_COURTESY_FILLER}(?:(?:eu )?nao(?: (?:precis[ao]|quero|mand[ae]r?|vou querer)(?: nada| nenhuma?| mandar| mais)?)?"
    rf"|nada|nenhuma?|zero|cancel(?:ar?|e|ad[ao])|dispens[ao]|sem(?= (?:[ao]s? )?{_PRODUCT})|na|n/a|-+)"
    rf"(?: (?:[ao]s? |de )?{_PRODUCT})?{_COURTESY_FILLER}\z"
)
_AFFIRMATIVE = rf"\A(?:(?:sim|s|ok|x|quero|pode ser|pode mandar|o de sempre|por favor)\b{_COURTESY_FILLER})++\z"


def normalise_numbers(answer: ColumnOrName) -> Column:
    """Normalise the answer to use ASCII digits and decimal points, replacing number words with numerals."""
    text = F.translate(
        normalise_text(F.regexp_replace(answer, r"\s", " ")),
        "０１２３４５６７８９",
        "0123456789",
    )
    numerals = F.str_to_map(
        F.lit(",".join(f"{word}:{numeral}" for word, numeral in _NUMBER_WORDS.items()))
    )
    words = F.split(F.regexp_replace(text, r"\p{M}", ""), r"\b")
    text = F.array_join(
        F.transform(words, lambda word: F.coalesce(numerals[word], word)), ""
    )
    # Combine compound numbers: "200 e 50 e 5" becomes 255, and "2 mil e 500" becomes 2500.
    text = F.regexp_replace(
        text, r"(?<=\b[2-9]|\b[1-9]0)0 e (?=[1-9]\b(?!/| terco| quarto))", ""
    )
    text = F.regexp_replace(text, r"(?<=\b[1-9])00 e (?=[1-9]\d\b)", "")
    text = F.regexp_replace(
        F.regexp_replace(text, r"(?<=(?<![\d.,/])\d{1,3}) mil\b", "000"),
        r"\bmil\b",
        "1000",
    )
    text = F.regexp_replace(text, r"(?<=\d)000 e (?=[1-9]\d\d\b)", "")
    for pattern, fraction in _FRACTIONS.items():
        text = F.regexp_replace(text, pattern, fraction)
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(text, _THOUSANDS_SEPARATOR, ""), r"(?<=\d),(?=\d)", "."
        )
    )


def mask_item_terms(text: Column, product: ColumnOrName, unit: ColumnOrName) -> Column:
    """Replace the item's product and unit words with placeholders in `normalise_numbers` output."""
    product_tokens = tokenise_name(product)
    unit_tokens = tokenise_name(unit)

    def mask_token(token: Column) -> Column:
        return (
            F.when(
                token.rlike(
                    rf"[^a-z]|\A(?:[a-z]?|ou|sem|nao|{HALF_WORD}|{_MEASURE})\z"
                ),
                token,
            )
            .when(F.array_contains(product_tokens, singularise(token)), _PRODUCT)
            .when(F.array_contains(unit_tokens, singularise(token)), _OWN_UNIT)
            .otherwise(token)
        )

    masked_text = F.array_join(F.transform(F.split(text, r"\b"), mask_token), "")
    return F.regexp_replace(
        masked_text, f"{_PRODUCT}(?:[ -](?:d[aeo]s? )?{_PRODUCT})++", _PRODUCT
    )


def is_refusal(text: Column) -> Column:
    """Check whether `mask_item_terms` output consists only of a refusal, such as ``hoje não``."""
    return text.rlike(_REFUSAL)


def is_affirmative(text: Column) -> Column:
    """Check whether `normalise_numbers` output consists only of a request for the product."""
    return text.rlike(_AFFIRMATIVE)


def counts_product(text: Column) -> Column:
    """Check whether `mask_item_terms` output counts pieces of the product (``6 tomates``) rather than sale units."""
    return text.rlike(rf"(?:\d|\b{HALF_WORD}) {_PRODUCT}")


def strip_filler(text: Column) -> Column:
    """Strip courtesy phrases and preferences from `mask_item_terms` output. ``2 tomates`` becomes a piece count."""
    text = F.regexp_replace(F.replace(text, F.lit('"')), rf"\b(?:{_PREFERENCE})\b", ",")
    text = F.regexp_replace(
        F.regexp_replace(text, rf"(?<!\d )\b{HALF_WORD}\b", "1/2"),
        rf"(?<=\d) {_PRODUCT}",
        " un",
    )
    text = F.regexp_replace(
        text, rf"\b(?:{_COURTESY}|{_LEAD_IN}|(?:d[aeo]s? )?{_PRODUCT})\b|\Ax|x\z", ","
    )
    return F.regexp_replace(
        text, rf"\A(?:(?![.,]\d){_SEPARATOR})++|(?<!{_SEPARATOR}){_SEPARATOR}++\z", ""
    )


def split_terms(text: Column) -> Column:
    """Split `strip_filler` output into ``first`` and ``second`` numbers, their measures and the connecting ``link``."""
    first, first_measure, link, second, second_measure = (
        F.regexp_extract(text, _AMOUNT, idx) for idx in range(1, 6)
    )
    return F.struct(
        _parse_number(first).alias("first"),
        _lookup_measure(first_measure).alias("first_measure"),
        F.trim(link).alias("link"),
        _parse_number(second).alias("second"),
        _lookup_measure(second_measure).alias("second_measure"),
        second.contains("/").alias("ends_in_fraction"),
    )


def parse_amount(terms: Column) -> Column:
    """Return the ``amount``, optional ``alternative`` and shared ``measure``, or null if the terms are invalid.

    Two terms can be a pack count and pack size (``2 de 500 g``), a sum (``1 kg e 200 g``, or ``1 1/2`` when the first
    term is a single digit) or alternatives (``2 ou 3``).
    """
    first = terms["first"]
    link = terms["link"]
    second = terms["second"]
    unit1 = terms["first_measure"]
    unit2 = terms["second_measure"]
    result_unit = F.coalesce(unit2, unit1)
    missing_unit = unit1.isNull() | unit2.isNull()
    ratio = F.when(missing_unit, 1.0).when(
        unit1["dimension"] == unit2["dimension"], unit1["size"] / unit2["size"]
    )

    def to_struct(amount: Column, alternative: Column | None = None) -> Column:
        alternative = F.lit(alternative).cast("double")
        return F.struct(
            amount.alias("amount"),
            alternative.alias("alternative"),
            result_unit.alias("measure"),
        )

    is_integer = first % 1 == 0
    is_pack_count = is_integer & (
        unit1.isNull() | (~unit1["dimension"].isin(MASS, VOLUME) & (unit1["size"] == 1))
    )
    is_sum = (ratio > 1) | (is_integer & terms["ends_in_fraction"] & (ratio == 1))
    return (
        F.when(first.isNull(), None)
        .when(second.isNull(), to_struct(first))
        .when(
            link.isin("x", "de")
            & is_pack_count
            & unit2["dimension"].isin(MASS, VOLUME),
            to_struct(first * second),
        )
        .when(
            ((link == "e") | ((link == "") & (first < 10))) & is_sum,
            to_struct(first * ratio + second),
        )
        .when(
            link.isin("ou", "a") & ratio.isNotNull(), to_struct(first * ratio, second)
        )
    )


def parse_sale_unit(unit: Column) -> Column:
    """Parse a header unit from `normalise_numbers` into its ``measure`` and any per-item ``amount`` and ``pack``."""
    sized_re = rf"(?<![\d./])({_NUMBER}) ?{_MEASURE}"
    name_re = rf"\b{_MEASURE}"
    unit = F.regexp_replace(unit, rf"\b{HALF_WORD}\b", "1/2")
    word = F.when(unit.rlike(sized_re), F.regexp_extract(unit, sized_re, 2)).otherwise(
        F.regexp_extract(unit, name_re, 1)
    )
    return F.struct(
        _parse_number(F.regexp_extract(unit, sized_re, 1)).alias("amount"),
        _lookup_measure(word).alias("measure"),
        F.regexp_extract(unit, rf"\b({'|'.join(_PACKS)})s?\b", 1).alias("pack"),
    )


def measure(dimension: str, size: int) -> Column:
    """Build a literal measure struct with the same schema as parsed measures."""
    return F.struct(F.lit(dimension).alias("dimension"), F.lit(size).alias("size"))


def is_pack(measure_struct: Column) -> Column:
    """Check whether a measure is a pack type, such as a bunch or a jar."""
    return measure_struct["dimension"].isin(*_PACKS)


def is_single_piece_pack(measure_struct: Column) -> Column:
    """Check whether a measure is a single-piece pack, for which the piece count equals the pack count."""
    return measure_struct["dimension"].isin(*_SINGLE_PACKS)


def _lookup_measure(word: Column) -> Column:
    entries = (
        f"'{spelling}', named_struct('dimension', '{dimension}', 'size', {size})"
        for spellings, (dimension, size) in _MEASURES.items()
        for spelling in spellings.split("|")
    )
    return F.expr(f"map({', '.join(entries)})")[word]


def _parse_number(number: Column) -> Column:
    numerator, denominator = (
        F.split_part(number, F.lit("/"), F.lit(part)).try_cast("double")
        for part in (1, 2)
    )
    return numerator / F.coalesce(denominator, F.lit(1))
