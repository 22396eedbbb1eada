"""End-to-end CLI tests that compare generated reports with hand-computed results. All customer data is synthetic."""

from pathlib import Path

import pytest

from packhouse.cli import main
from packhouse.form import IDENTITY_HEADERS
from packhouse.jobs import intake
from tests.comparing import collect_sorted_rows

BASKETS = """basket,slot,choice_text
cesta_grande,3,CESTA GRANDE
cesta_pequena,1,CESTA PEQUENA
cesta_media,2,CESTA MÉDIA
"""

BASKET_SHEET = """\
Indicação de data e hora,NOME COMPLETO,CELULAR,E-MAIL,ENDEREÇO COMPLETO,BAIRRO,CEP,CESTAS PRONTAS,\
"Alface (unidade) - R$ 2,50","Tomate (kg) - R$7,00","Cenoura (kg) - PROMOÇÃO R$ 4,00",\
"Polpa de fruta (100 g) - R$ 2,00",FORMA DE PAGAMENTO
24/04/2017 08:00:00,Cliente A,0001,a@example.com,"Rua 1, casa 2",Norte,70700-100,,,meio kg,,"Acerola, Caju",Dinheiro
24/04/2017 09:00:00,Cliente B,0002,b@example.com,Rua 2,Sul,70200-000,CESTA PEQUENA,1 unidade,,,,Cartão
24/04/2017 10:00:00,Cliente C,0003,c@example.com,Rua 3,Leste,,,,2 kg,3 kg,,Dinheiro
24/04/2017 11:00:00,Cliente A,0001,a@example.com,Rua 9,Oeste,71000-000,,2 unidades,,,Caju,Cheque
"""

EXPECTED_SLIPS_CSV = """\
,,,,
Cliente B (Sul) 0002,,,,
Cartão,,,,
Rua 2,,,,
Produto,Unidade de medida,Valor unitário,Quantidade,Valor total
Alface ,unidade,"R$ 2,50","1,0","R$ 2,50"
cesta pequena,cesta pequena,"R$ 70,65","1,0","R$ 70,65"
cesta média,cesta média,"R$ 94,95","0,0","R$ 0,00"
cesta grande,cesta grande,"R$ 156,15","0,0","R$ 0,00"
,,,"2,0","R$ 73,15"
,,Taxa de entrega:,,
,,,,
,,,,
Cliente A (Oeste) 0001,,,,
Cheque,,,,
Rua 9,,,,
Produto,Unidade de medida,Valor unitário,Quantidade,Valor total
Alface ,unidade,"R$ 2,50","2,0","R$ 5,00"
Tomate ,kg,"R$ 7,00","0,5","R$ 3,50"
"Polpa de fruta  (Acerola, Caju)",100 g,"R$ 2,00","2,0","R$ 4,00"
Polpa de fruta  (Caju),100 g,"R$ 2,00","1,0","R$ 2,00"
,,,"5,5","R$ 14,50"
,,Taxa de entrega:,,
,,,,
,,,,
Cliente C (Leste) 0003,,,,
Dinheiro,,,,
Rua 3,,,,
Produto,Unidade de medida,Valor unitário,Quantidade,Valor total
Tomate ,kg,"R$ 7,00","2,0","R$ 14,00"
Cenoura  - PROMOÇÃO,kg,"R$ 4,00","3,0","R$ 12,00"
,,,"5,0","R$ 26,00"
,,Taxa de entrega:,,
,,,,
"""

EXPECTED_PRODUCTS_CSV = """\
Produto,Medida,Valor unitário,Quantidade total,Valor total
Alface ,unidade,"R$ 2,50",3,"R$ 7,50"
Cenoura  - PROMOÇÃO,kg,"R$ 4,00",3,"R$ 12,00"
"Polpa de fruta  (Acerola, Caju)",100 g,"R$ 2,00",2,"R$ 4,00"
Polpa de fruta  (Caju),100 g,"R$ 2,00",1,"R$ 2,00"
Tomate ,kg,"R$ 7,00","2,5","R$ 17,50"
cesta grande,cesta grande,"R$ 156,15",0,"R$ 0,00"
cesta média,cesta média,"R$ 94,95",0,"R$ 0,00"
cesta pequena,cesta pequena,"R$ 70,65",1,"R$ 70,65"
"""

EXPECTED_CUSTOMERS_CSV = """\
Cliente,Quantidade total,Valor total
Cliente A,"5,5","R$ 14,50"
Cliente B,2,"R$ 73,15"
Cliente C,5,"R$ 26,00"
"""

WINDOW_SHEET = f"""\
{",".join(IDENTITY_HEADERS.values())},Preferência de Entrega,"Tomate (kg) - R$ 7,00","Couve (maço) - R$3,00"
28/03/2017 08:00:00,Cliente E,0005,e@example.com,Rua 5,Norte,70900-000,Dinheiro,Entre 8h e 12h,meio kg,
28/03/2017 09:00:00,Cliente D,0004,d@example.com,Rua 4,Sul,70100-000,Cheque,Entrega livre,1 kg,2 maços
"""


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_single_file_reports_use_custom_settings_and_skip_no_input(
    spark, inbox, output, tmp_path, capsys
):
    (inbox / "_respostas.csv").write_text(
        BASKET_SHEET.replace("CELULAR", "Fone"), encoding="utf-8"
    )
    (inbox / "empty.csv").touch()
    (tmp_path / "baskets.csv").write_text(BASKETS, encoding="utf-8")
    (tmp_path / "own.json").write_text(
        '{"header_spellings": {"Fone": "CELULAR"}}', encoding="utf-8"
    )
    options = [
        "--baskets",
        str(tmp_path / "baskets.csv"),
        "--settings",
        str(tmp_path / "own.json"),
        "--single-files",
    ]

    main(
        [
            "reports",
            str(inbox),
            output,
            "--layout",
            "basket",
            *options,
            "--title",
            "_respostas",
            "--title",
            "empty",
        ]
    )

    assert {
        path.name: path.read_text(encoding="utf-8")
        for path in Path(output).rglob("*.csv")
    } == {
        "_pedidos.csv": EXPECTED_SLIPS_CSV,
        "_produtos.csv": EXPECTED_PRODUCTS_CSV,
        "_clientes.csv": EXPECTED_CUSTOMERS_CSV,
        "_repetidos.csv": "nome,qt_dist_ts\nCliente A,2\n",
    }
    assert collect_sorted_rows(intake.read_quarantine(spark, output), "status") == [
        ("empty",)
    ]
    stdout = capsys.readouterr().out
    assert "Cliente A" in stdout and "No accepted download: empty" in stdout


@pytest.mark.parametrize("target", [".", "reports", ".."])
def test_rejects_output_path_overlapping_input(spark, inbox, target, capsys):
    with pytest.raises(SystemExit):
        main(["reports", str(inbox), str(inbox / target), "--layout", "wide"])
    assert "overlaps the input" in capsys.readouterr().err


def test_basket_layout_requires_baskets_option(inbox, output, capsys):
    with pytest.raises(SystemExit):
        main(["reports", str(inbox), output, "--layout", "basket"])
    assert "--baskets" in capsys.readouterr().err
