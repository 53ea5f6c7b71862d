"""Payment-request payloads and their URL encoding, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .money import cents_text

# Fixed header lines of an EPC (SEPA credit transfer) QR payload:
# service tag, version, character set (1 = UTF-8), identification.
EPC_HEADER = ["BCD", "002", "1", "SCT"]

# Default purpose prefix of a settlement transfer.
PURPOSE_PREFIX = "BJ"

# QR-code service that renders a payload; nothing is fetched by this library.
QR_SERVICE_URL = "https://qr.example/create?size=300x300&data="


def epc_payload(owner: Column, iban: Column, amount: Column, purpose: Column) -> Column:
    """Eleven lines joined by line feeds, without a trailing one: header,
    empty BIC, receiver, IBAN without spaces, ``EUR`` + amount, two empty
    lines, purpose."""
    def text(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))

    lines = [F.lit(x) for x in EPC_HEADER] + [
        F.lit(""),
        text(owner),
        text(F.replace(iban, F.lit(" "), F.lit(""))),
        F.concat(F.lit("EUR"), cents_text(amount)),
        F.lit(""),
        F.lit(""),
        text(purpose),
    ]
    return F.concat_ws("\n", *lines)


def percent_encode(text: Column) -> Column:
    """Percent-encode the UTF-8 bytes of ``text``.

    Letters, digits and ``_ . - ~ /`` stay; every other byte becomes ``%XX``
    with upper-case hex. Spark's ``url_encode`` follows HTML form rules, which
    differ in four places, so those are corrected afterwards: space (``+``),
    ``*`` (kept), ``~`` and ``/`` (both escaped).
    """
    encoded = F.url_encode(text)
    for old, new in (("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%2F", "/")):
        encoded = F.replace(encoded, F.lit(old), F.lit(new))
    return encoded


def payment_link(payload: Column, base_url: str = QR_SERVICE_URL) -> Column:
    return F.concat(F.lit(base_url), percent_encode(payload))
