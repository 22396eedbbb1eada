"""Edge-case rows for every input table. All rows are synthetic, and many are deliberately corrupted."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from packhouse.form import IDENTITY_FIELDS, IDENTITY_HEADERS, LAYOUT_HEADERS
from packhouse.sources.tables import WIDE_ITEM_COLUMNS
from tests.builders import make_round, make_export, make_csv

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
BLANKS = [None, "", " \t", "NA", " NA "]

HEADERS = [
    "Figo (kg) - R$ 2,25",
    "Figo (kg) - R$ 2,25",
    " FIGO (kg) - R$5\t",
    "Figo (kg) - PROMOÇÃO R$ 4,00",
    "Figo (kg) - PROMOÇÃO - R$ 1,995",
    "Mel (pote (500 g)) - R$ 9",
    "Ovos (caipira) (dúzia) extra - R$ 12.5",
    "Salsa - R$ ,5",
    "Couve () - R$ 3,",
    "Nabo (()) - R$  1,10 ",
    "Alho )( - R$ 7,004",
    'Pão "da casa",\nnovo (un) - R$ 8,00 - R$ 7,00',
    "Muda (un) - R$ 0,00",
    "Boi (arroba) - R$ 9999999999,99",
    "Trator (un) - R$ 9999999999,995",
    "Caixa (un) - R$ 1.234,56",
    "Jaca (un) - R$ 3\n",
    "Uva (kg) - R$ ３",
    "(kg) - R$ 4",
    "POLPA DE FRUTA (100 g) - R$ 2,00",
    "Polpa de fruta sem preço",
    "Leitoa com PAGAMENTO antecipado (un) - R$ 100,00",
    "Troco para pagamento",
    "cesta_pequena",
    "Recado",
    *BLANKS,
]
VALID_ANSWERS = ["1", "2 kg", " 3\t", "meio", "MEIA dúzia", "0", "12", "Cajá, 1 Umbu"]
EDGE_CASE_ANSWERS = [
    "uma",
    "1,5 kg",
    "1 e meio",
    "-1",
    "300g",
    "２",
    "na",
    "0" * 40 + "7",
    "9" * 11,
    "9" * 12,
    "9" * 60,
]
EDGE_CASE_ANSWERS += [
    "Cajá,Umbu",
    "cajá, , CAJÁ,",
    ",",
    "2\nbem maduros",
    '3 "grandes"',
    "por favor " * 400 + "2",
]

FIELDS = {
    "ts": [
        *(
            f"10/03/2024 {time}"
            for time in (
                "01:45:00",
                "02:15:00",
                "02:45:01",
                "03:00:00",
                "03:30:00",
                "23:59:59",
            )
        ),
        *(
            "03/11/2024 01:30:00",
            " 09/03/2024 12:00:00",
            "29/02/2024 00:00:00",
            "01/01/1500 10:10:10",
        ),
        *(
            "31/02/2024 10:00:00",
            "10/03/2024 24:00:00",
            "10/03/2024 10:00:60",
            "1/3/2024 10:00:00",
            "10/03/2024",
        ),
        *("2024-03-10 10:00:00", "10/03/2024 10:00:00\n", "10/03/0000 10:00:00"),
    ],
    "nome": [
        *(
            "Ana Sá",
            "ana sa",
            "Ana  Sá",
            "Ana Sé",
            "Ena Sá",
            "Aan Sá",
            "Ana Sáa",
            "\tAna Sá ",
            "A",
            "B",
            "AB",
        ),
        *(
            "#1",
            'Zé "Z", o\\',
            "Duas\r\nLinhas",
            "Retorno\rSó",
            "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
            "🍅",
            "na",
        ),
    ],
    "celular": [
        "(00) 90000-0001",
        "+55 00900000001",
        "00900000002",
        "00 90000 0003",
        "9000-0001",
        "o mesmo",
    ],
    "email": [
        "a@example.com",
        "A@Example.com",
        "b@example.com",
        "c@example.com",
        "não tenho",
    ],
    "endereco": [
        "Rua Um, 5",
        "RUA UM, 5",
        'Rua Dois, 7\nportão "azul"',
        "Sítio Alegre",
    ],
    "bairro": ["Centro", "CENTRO", "Vila Água"],
    "cep": [
        "12345-678",
        "12345678",
        "-1-2345679",
        "01234-567",
        "12.345-678",
        "12345 678",
        "1e5",
        ".",
        "5.",
        "9" * 400,
    ],
    "pagamento": ["Pix", "PIX", "Cartão", "na"],
    "entrega": ["Entre 7h e 10h", "ENTREGA livre", "enentretre"],
    "cesta": ["cesta média", "CESTA PEQUENA ou CESTA GRANDE", "CESTA MEDIA"],
}
FILE_NAMES = [
    *["respostas.csv"] * 2,
    "Feira.CSV",
    "respostas/respostas: 50%.csv.csv",
    "",
    "çã" * 200,
    "x.csv\n",
]
LAYOUTS = ["basket", "window", "wide", "basket", "other"]

FIRST_ID = 9_000_000
N_ROUNDS = 15
UNKNOWN_ROUND_ID = FIRST_ID - 1


def write_edge_case_tables(sample_dir: str, folder: Path) -> str:
    """Write the sample tables with edge-case rows appended, and return the output directory."""
    rng = random.Random(7)
    choice_texts = pq.read_table(Path(sample_dir, "basket_options.parquet"))[
        "choice_text"
    ].to_pylist()
    rounds = [_generate_round(rng, index) for index in range(N_ROUNDS)]
    rows_by_table = {
        "form_rounds": rounds,
        "form_responses": _responses(rng, rounds, choice_texts),
        "wide_responses": _generate_wide_rows(rng),
        "form_exports": _generate_exports(rng, rounds, choice_texts),
        "basket_options": [
            {
                "basket": "cesta figo - R$ 3,00",
                "slot": -5,
                "choice_text": "FIGOS (2) - FIGO,  figo , , Salsa",
            },
            {
                "basket": "cesta surpresa - R$ 9,00",
                "slot": 8,
                "choice_text": "SURPRESA",
            },
            {"basket": "cesta sem preço", "slot": 9, "choice_text": "GRÁTIS - Figo"},
        ],
        "delivery_zones": _generate_zones(),
        "harvest_lots": _generate_lots(rng, rounds),
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(Path(sample_dir, f"{name}.parquet"))
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _generate_round(rng: random.Random, index: int) -> dict:
    headers = {3: None, 4: [], 6: ["Recado"], 7: HEADERS * 4}.get(
        index, rng.sample(HEADERS, 22)
    )
    return make_round(
        FIRST_ID + index,
        hub_id=900 + index // 11,
        layout=LAYOUTS[index % len(LAYOUTS)],
        file_name=FILE_NAMES[index % len(FILE_NAMES)],
        delivery_date=date(2024, 10, 31)
        + timedelta(days=rng.choice([0, 0, 1, 40, 130])),
        closes_at=rng.choice(
            [
                None,
                datetime(2024, 3, 10, 2, 15),
                datetime(2024, 3, 10, 1, 44, 59, 999_999),
            ]
        ),
        headers=headers,
    )


def _cells(rng: random.Random, count: int) -> list[str | None]:
    value_pools = rng.choices(
        [BLANKS, VALID_ANSWERS, EDGE_CASE_ANSWERS], [85, 13, 2], k=count
    )
    return [rng.choice(pool) for pool in value_pools]


def _fields(rng: random.Random, choice_texts: list[str]) -> dict:
    fields = {
        name: rng.choice([*values, rng.choice(BLANKS)])
        for name, values in FIELDS.items()
    }
    return {
        **fields,
        "cesta": rng.choice([fields["cesta"], None, None, "SURPRESA", *choice_texts]),
    }


def _responses(
    rng: random.Random, rounds: list[dict], choice_texts: list[str]
) -> list[dict]:
    round_ids = [
        UNKNOWN_ROUND_ID,
        *[FIRST_ID] * 5,
        *(round_row["round_id"] for round_row in rounds[:-3]),
    ]
    rows = []
    for _ in range(500):
        answers = rng.choice(
            [None, *(_cells(rng, width) for width in (0, 5, 22, 22, 22, 130))]
        )
        rows.append(
            {
                "round_id": rng.choice(round_ids),
                "answers": answers,
                **_fields(rng, choice_texts),
            }
        )
    rows += rng.choices(rows, k=40)
    rows += [{**row, "ts": rng.choice(FIELDS["ts"])} for row in rng.choices(rows, k=40)]
    ids = [*range(-200, 0), *range(2**62, 2**62 + 7 * (len(rows) - 200), 7)]
    rng.shuffle(ids)
    return [
        {"response_id": response_id, **row}
        for response_id, row in zip(ids, rows, strict=True)
    ]


def _generate_wide_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "row_id": -index,
            "round_id": rng.choice(
                [
                    UNKNOWN_ROUND_ID,
                    *(FIRST_ID + offset for offset in (0, 1, 3, 7, 11, 12, 13)),
                ]
            ),
            **_fields(rng, []),
            **dict(
                zip(WIDE_ITEM_COLUMNS, _cells(rng, len(WIDE_ITEM_COLUMNS)), strict=True)
            ),
        }
        for index in range(1, 60)
    ]


def _generate_exports(
    rng: random.Random, rounds: list[dict], choice_texts: list[str]
) -> list[dict]:
    downloads = [
        (row["round_id"], text)
        for row in rounds[:5]
        for text in _generate_snapshots(rng, row, choice_texts)
    ]
    header = ",".join(IDENTITY_HEADERS.values())
    invalid_csvs = [None, "", BYTE_ORDER_MARK, "\r\n\n", " ", "<html>500</html>"]
    invalid_csvs += [f'{header}\n"cut', f'{header}\na"b"', f'{header}\n"a"b']
    invalid_csvs += [
        f'{header}\n"a"\r',
        2 * BYTE_ORDER_MARK + header,
        f"{header},CEP,BAIRRO",
        header.replace("CEP", "cep") + ",BAIRRO",
    ]
    downloads += [(FIRST_ID + 2, text) for text in invalid_csvs]
    downloads += [
        (UNKNOWN_ROUND_ID, header),
        (UNKNOWN_ROUND_ID, '"'),
        (UNKNOWN_ROUND_ID, "CEP"),
        (FIRST_ID + 9, f"{header},Figo - R$ 1"),
    ]
    downloads += [
        (
            FIRST_ID + 14,
            f'\n{header}\r\n\r\n,,,\n""\n \n"""",a\rb," NA ",,,,"1\r\n2",x\r',
        )
    ]
    downloads += [
        (round_id, corrupt)
        for round_id, text in downloads[:15:2]
        for corrupt in _generate_corrupt_csvs(rng, text)
    ]
    exports = [
        make_export(-index, *download, hour=rng.randrange(3))
        for index, download in enumerate(downloads, 1)
    ]
    return exports + rng.choices(exports, k=8)


def _generate_corrupt_csvs(rng: random.Random, text: str) -> list[str]:
    """Return four corrupt CSVs: one truncated inside quotes, one with a stray quote, two with bad identity headers."""
    offset = rng.randrange(len(text))
    bad_header_csv = text.replace("ENDEREÇO", "ENDERE??O").replace("CELULAR", "Celular")
    return [
        text[: text.rindex('"')],
        f'{text[:offset]}"{text[offset:]}',
        bad_header_csv,
        bad_header_csv.replace("BAIRRO", "cep"),
    ]


def _generate_snapshots(
    rng: random.Random, round_row: dict, choice_texts: list[str]
) -> list[str]:
    """Generate successive CSV snapshots of one sheet, each with its identity columns in different positions."""
    layout_headers = {
        field: header
        for field, (layout, header) in LAYOUT_HEADERS.items()
        if layout == round_row["layout"]
    }
    other_headers = [
        header
        for _, header in LAYOUT_HEADERS.values()
        if header not in layout_headers.values()
    ]
    header_row = {
        **IDENTITY_HEADERS,
        **layout_headers,
        **dict(enumerate([*rng.sample(HEADERS, 20), *other_headers])),
    }
    n_items = len(header_row) - len(IDENTITY_FIELDS) - len(layout_headers)
    rows, snapshots = [], []
    for _ in range(3):
        new_rows = [
            {**_fields(rng, choice_texts), **dict(enumerate(_cells(rng, n_items)))}
            for _ in range(12)
        ]
        rows = [
            {**row, 0: "5"} if rng.random() < 0.2 else row
            for row in rows
            if rng.random() < 0.8
        ]
        rows += new_rows + new_rows[:2]
        columns = list(range(n_items))
        for field in (*IDENTITY_FIELDS, *layout_headers):
            columns.insert(rng.randrange(len(columns) + 1), field)
        records = [[row[column] for column in columns] for row in [header_row, *rows]]
        records[-1], records[-2] = records[-1][:9], [*records[-2], "surplus"]
        snapshots.append(
            rng.choice(["", BYTE_ORDER_MARK])
            + make_csv(records, rng.choice(["\n", "\r\n", "\n\n"]))
        )
    return snapshots


def _generate_lots(rng: random.Random, rounds: list[dict]) -> list[dict]:
    return [
        {
            "lot_id": -index,
            "delivery_date": rng.choice(rounds)["delivery_date"],
            "product": rng.choice(["Figo", " FIGO ", "\tFigo", "Salsa", "", None]),
            "unit": rng.choice(["kg", " KG", "cesta", None]),
            "qt": rng.choice([None, *map(Decimal, ("-3", "0", "0.5", "2", "7.3"))]),
        }
        for index in range(1, 120)
    ]


def _generate_zones() -> list[dict]:
    ranges = [
        (12345678, 12345678),
        (12345678, 12345678),
        (12340000, 12350000),
        (9, 1),
        (-(2**31), 1234567),
    ]
    return [
        {
            "zone_id": -index,
            "cep_from": cep_from,
            "cep_to": cep_to,
            "fee": Decimal(index),
        }
        for index, (cep_from, cep_to) in enumerate(ranges, 1)
    ]
