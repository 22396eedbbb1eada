"""Order form definitions: layouts, fixed questions and report labels."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from pathlib import Path

# The basket layout adds a ready-basket question and the window layout a delivery-window question.
# Any other layout is parsed as the wide layout, which has neither.
BASKET_LAYOUT = "basket"
WIDE_LAYOUT = "wide"
WINDOW_LAYOUT = "window"
LAYOUTS = (BASKET_LAYOUT, WIDE_LAYOUT, WINDOW_LAYOUT)

# Questions common to all layouts: column name -> header.
IDENTITY_HEADERS = {
    "ts": "Indicação de data e hora",
    "nome": "NOME COMPLETO",
    "celular": "CELULAR",
    "email": "E-MAIL",
    "endereco": "ENDEREÇO COMPLETO",
    "bairro": "BAIRRO",
    "cep": "CEP",
    "pagamento": "FORMA DE PAGAMENTO",
}

# Layout-specific questions: column name -> (layout, header).
LAYOUT_HEADERS = {
    "entrega": (WINDOW_LAYOUT, "Preferência de Entrega"),
    "cesta": (BASKET_LAYOUT, "CESTAS PRONTAS"),
}

IDENTITY_FIELDS = tuple(IDENTITY_HEADERS)
CONTACT_FIELDS = ("celular", "email", "endereco", "bairro", "cep", "pagamento")
FIXED_FIELDS = (*IDENTITY_HEADERS, *LAYOUT_HEADERS)

# Placeholder for missing values in sheets and reports.
MISSING = "NA"

# Standard ready baskets: column name -> (display name, price).
STANDARD_BASKETS = {
    "cesta_pequena": ("cesta pequena", "70,65"),
    "cesta_media": ("cesta média", "94,95"),
    "cesta_grande": ("cesta grande", "156,15"),
}

# Keywords and patterns used to parse headers and answers.
PRICE_SEPARATOR = " - R$"
WINDOW_PRICE_SEPARATOR = " - R$ "
PROMOTION_MARKER = "PROMOÇÃO"
PAYMENT_WORD = "pagamento"
PULP_WORDS = "polpa de fruta"
HALF_WORD = "mei[ao]"
WINDOW_FILLER_WORD = "entre"

# Report names, which replace RESPONSES_WORD in the source sheet's file name.
SLIP_REPORT = "pedidos"
PRODUCT_REPORT = "produtos"
CUSTOMER_REPORT = "clientes"
REPORTS = (SLIP_REPORT, PRODUCT_REPORT, CUSTOMER_REPORT)
REPEATS_REPORT = "repetidos"
RESPONSES_WORD = "respostas"

# Labels used in the reports.
CURRENCY_PREFIX = "R$ "
DELIVERY_FEE_LABEL = "Taxa de entrega:"
SLIP_TITLES = (
    "Produto",
    "Unidade de medida",
    "Valor unitário",
    "Quantidade",
    "Valor total",
)
PRODUCT_TITLES = {
    "produto": "Produto",
    "medida": "Medida",
    "valor_unitario": "Valor unitário",
    "quantidade_total": "Quantidade total",
    "valor_total": "Valor total",
}
CUSTOMER_TITLES = {
    "cliente": "Cliente",
    "quantidade_total": "Quantidade total",
    "valor_total": "Valor total",
}

# Column names of a report grid.
GRID_CELLS = ("c1", "c2", "c3", "c4", "c5")


@dataclass(frozen=True)
class Basket:
    """A ready basket, defined by its item header and its option text on the form."""

    name: str
    choice_text: str

    @property
    def short_name(self) -> str:
        """The choice text up to its first parenthesis, such as ``CESTA PEQUENA``."""
        return self.choice_text.partition(" (")[0]

    @property
    def contents(self) -> list[str]:
        """The products listed after the title, as written and including duplicates."""
        items = self.choice_text.partition(" - ")[2].split(", ")
        return [product for item in items if (product := item.strip(" "))]


@dataclass(frozen=True)
class Settings:
    """Hub-specific overrides of the standard form. Anything omitted keeps its default.

    ``header_spellings`` maps a hub's header alias to the standard header.
    ``basket_prices`` maps the name of any ready basket to its price, such as ``"74,90"``.
    """

    header_spellings: Mapping[str, str] = field(default_factory=dict)
    basket_prices: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        standard_headers = {
            *IDENTITY_HEADERS.values(),
            *(header for _, header in LAYOUT_HEADERS.values()),
        }
        for alias, header in self.header_spellings.items():
            if header not in standard_headers or alias in standard_headers - {header}:
                raise ValueError(f"{alias!r} cannot count as {header!r}")
        for basket, price in self.basket_prices.items():
            if not re.fullmatch(r"[0-9]+([.,][0-9]+)?", str(price)):
                raise ValueError(f"{price!r} is not a price for {basket}")

    @property
    def price_list(self) -> str:
        """The effective basket prices as canonical JSON, independent of how the amounts were formatted."""
        prices = {name: price for name, (_, price) in STANDARD_BASKETS.items()} | dict(
            self.basket_prices
        )
        amounts = {
            name: f"{Decimal(str(price).replace(',', '.')).normalize():f}"
            for name, price in prices.items()
        }
        return json.dumps(amounts, ensure_ascii=False, sort_keys=True)

    @classmethod
    def of(cls, source: "Settings | str | None") -> "Settings":
        """Resolve settings from an existing instance, a JSON file path, or None for the defaults."""
        if isinstance(source, str):
            return cls(**json.loads(Path(source).read_text(encoding="utf-8")))
        return source or cls()


DEFAULT_SETTINGS = Settings()
