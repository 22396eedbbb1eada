"""Normalise free-text addresses and split them into street and house number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from packhouse.functions import ColumnOrName
from packhouse.functions.cells import normalise_text

# Brazilian street types and their common abbreviations.
_STREET_TYPES = {
    "alameda": "al",
    "avenida": "av|avda",
    "estrada": "est|estr",
    "praca": "pc|pca",
    "quadra": "q|qd",
    "rodovia": "rod",
    "rua": "r",
    "travessa": "tr|trav|tv",
}

# An apartment, room or floor within a building.
_APARTMENT = r" (?:(?:ap|apt|apto|apartamento|sala) ?\d+[a-z]?|\d+o? andar)\b"

# Keywords that introduce a house or lot identifier, and the non-digit forms that identifier can take.
_HOUSE_MARKER = (
    "casa|cs|lote|lt|conjunto|conj|cj|bloco|bl|chacara|sitio|modulo|numero|num|n|km"
)
_NUMERAL = "[a-z]|[ivx]+|um|dois|tres|quatro|cinco|seis|sete|oito|nove|dez"

# Delivery directions start with one of these keywords and span plain words up to a comma, house marker or street type.
# Directions containing an identifier, as in "esquina com a rua 9" or "portão B", may distinguish houses and do not match.
_DIRECTION_WORD = "seguir|virar|depois|antes|perto|proximo|ao lado|em frente|atras|esquina|portao|fundos|tocar"
_NEXT_ADDRESS_PART = rf"(?<! d[aeo]| [ao]| ao) (?:{_HOUSE_MARKER}|{'|'.join([*_STREET_TYPES, *_STREET_TYPES.values()])})\b"
_DIRECTION_END = rf" ,|\z|{_NEXT_ADDRESS_PART}"
_DIRECTION = (
    rf" (?:{_DIRECTION_WORD})\b"
    rf"(?:(?!{_NEXT_ADDRESS_PART}| (?:{_NUMERAL})(?:{_DIRECTION_END})| [b-df-np-z]\b) \p{{L}}++\b)*+(?={_DIRECTION_END})"
)

# The house number is the first number after at least two words, so the 7 in "rua 7 de maio 120" stays in the street name.
_STREET_AND_NUMBER = r"\A(\S+ .+?)(?: (?:n|no|num|numero))? 0*(\d+[a-z]?(?: .*)?)\z"


def normalise_address(address: ColumnOrName) -> Column:
    """Normalise to plain lowercase words, expand the street type, and remove apartment numbers and delivery directions.

    Directions are removed only after the first number, and never along with another number or a house marker. They are
    kept if the address has no house identifier, since nothing else distinguishes it from its neighbours.
    """
    clauses = F.regexp_replace(
        F.regexp_replace(normalise_text(address), r"[\p{M}ºª°]", ""),
        r"[,;()\r\n]| - ",
        " , ",
    )
    clauses = F.regexp_replace(
        F.trim(F.regexp_replace(clauses, r"[^\p{L}\p{N},]+", " ")), _APARTMENT, ""
    )
    prefix, suffix = (
        F.regexp_extract(clauses, r"\A(\D*+)(.*)", group_idx) for group_idx in (1, 2)
    )
    without_directions = F.concat(prefix, F.regexp_replace(suffix, _DIRECTION, ""))
    stripped, full = (
        F.trim(F.regexp_replace(text, "[ ,]+", " "))
        for text in (without_directions, clauses)
    )
    normalised = F.when(
        stripped.rlike(rf"{_STREET_AND_NUMBER}| (?:{_HOUSE_MARKER}) \S"), stripped
    ).otherwise(full)
    for street_type, abbreviations in _STREET_TYPES.items():
        normalised = F.regexp_replace(
            normalised, rf"\A(?:{abbreviations}) ", f"{street_type} "
        )
    return normalised


def split_address(normalised: Column) -> tuple[Column, Column]:
    """Split a normalised address into the street and the house number with any trailing text.

    If there is no house number, the whole address is returned as the street.
    """
    street = F.nullif(F.regexp_extract(normalised, _STREET_AND_NUMBER, 1), F.lit(""))
    house_no = F.nullif(F.regexp_extract(normalised, _STREET_AND_NUMBER, 2), F.lit(""))
    return F.coalesce(street, normalised), house_no


def extract_street_identifiers(street: ColumnOrName) -> Column:
    """Extract the street's numbers, numerals and house markers, where a single edit means a different location."""
    pattern = rf"(?<!\S)(?:(?:{_HOUSE_MARKER}) \S{{1,3}}|{_NUMERAL}|\S*\d\S*)(?!\S)"
    return F.array_join(F.regexp_extract_all(street, F.lit(pattern), 0), " ")
