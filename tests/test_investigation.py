import math
import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from policylens.investigation import queries
from policylens.investigation.documents import parse_documents, read_documents
from policylens.investigation.search import search
from policylens.schema import DELETED
from tests.books import read_rows
from tests.compare import assert_same_rows, to_dicts, index_by_key


def compute_expected_groups(data_dir: str) -> list[dict]:
    keys_by_customer = {}
    customers_by_key = defaultdict(list)
    for customer in read_rows(data_dir, "customers"):
        if not customer[DELETED]:
            digits = re.sub("[^0-9]", "", customer["phone"] or "")
            email = (customer["email"] or "").strip(" ").encode().lower()
            phone = digits if digits.strip("0") else None
            match_keys = [
                ("ssn", customer["ssn_hash"]),
                ("email", email),
                ("phone", phone),
            ]
            keys_by_customer[customer["customer_id"]] = [
                key for key in match_keys if key[1]
            ]
    for customer_id, match_keys in keys_by_customer.items():
        for key in match_keys:
            customers_by_key[key].append(customer_id)

    group_by_customer = {}
    for root_id in sorted(keys_by_customer):
        stack = [root_id]
        while stack:
            member_id = stack.pop()
            if member_id not in group_by_customer:
                group_by_customer[member_id] = root_id
                for key in keys_by_customer[member_id]:
                    stack += customers_by_key.pop(key, [])

    claims = [claim for claim in read_rows(data_dir, "claims") if not claim[DELETED]]
    group_sizes = Counter(group_by_customer.values())
    claim_counts = Counter(
        group_by_customer.get(claim["customer_id"]) for claim in claims
    )
    flagged_claims = [claim for claim in claims if claim["fraud_flag"] == 1]
    fraud_counts = Counter(
        group_by_customer.get(claim["customer_id"]) for claim in flagged_claims
    )
    return [
        {
            "customer_id": member_id,
            "group_id": group_id,
            "group_size": group_sizes[group_id],
        }
        | {
            "group_claims": claim_counts[group_id],
            "group_fraud_flags": fraud_counts[group_id],
        }
        for member_id, group_id in group_by_customer.items()
    ]


@pytest.mark.parametrize(
    "data_dir", ["large_dir", "hostile_dir", "empty_dir"], indirect=True
)
def test_customer_groups_match_reference_connected_components(spark, data_dir):
    actual_df = queries.linked_customer_groups(spark, data_dir)
    assert_same_rows(actual_df, compute_expected_groups(data_dir))


def test_customers_link_only_on_valid_identifiers_of_same_type(spark, book):
    # Synthetic contact details.
    contacts = [
        {"email": " Kim@Example.test "},
        {"email": "kim@example.test", "phone": "(555) 010-1"},
        {"phone": "5550101"},
        {"ssn_hash": "5550101", "email": "É@example.test"},
        {"email": "é@example.test", "phone": "000-000"},
        {"email": "  ", "phone": "000000", "ssn_hash": ""},
        {"email": "", "ssn_hash": ""},
    ]
    customers = [
        {"customer_id": i} | contact for i, contact in enumerate(contacts, start=1)
    ]
    actual = index_by_key(
        queries.linked_customer_groups(spark, book(customers=customers)), "customer_id"
    )
    assert [actual[i]["group_id"] for i in sorted(actual)] == [1, 1, 1, 4, 5, 6, 7]


@pytest.mark.parametrize(
    ("terms", "expected"),
    [
        (["FIRE", "fire", "smoke"], {1: (2, 3)}),
        (["dégât"], {2: (1, 1)}),
        (["42", "f.re", "(", "smoke damage"], {3: (1, 1)}),
        ([], {}),
    ],
)
def test_text_search_handles_arbitrary_terms(spark, book, terms, expected):
    texts = [
        "Fire! fire-door, smoke damage",
        "Dégât DÉGÂT",
        "x " * 100_000 + "42",
        "fireproof 421",
    ]
    claims = [
        {"claim_id": i, "description": text} for i, text in enumerate(texts, start=1)
    ]
    actual = to_dicts(queries.case_text_search(spark, book(claims=claims), terms))
    assert {
        row["row_key"]: (row["terms_matched"], row["hit_count"]) for row in actual
    } == expected


def test_parse_documents_extracts_kind_fields_and_searchable_text(spark, tmp_path):
    # Synthetic documents and contact details.
    files = {
        "claim_forms/form.txt": (
            "Claim CLM-2025-00017 on POL-2024-123456,\r\nsee CLM-2025-00017.\n\tWater  entered on "
            "2025-02-28 (not 2025-02-30). Repairs $1,250.50, drying $80. "
            "Call +1 (555) 010-0199 or write to kim.lee@mail.example.test."
        ).encode(),
        "unsorted/note.txt": b"Re: your claim\nDear Kim,",
        "inspection_photos/roof.jpg": b"\xff\xd8\xff\xe0\x00\x10JFIF",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(content)

    parsed_df = parse_documents(read_documents(spark, str(tmp_path)))
    by_kind = index_by_key(parsed_df, "kind")

    assert {kind: row["has_text"] for kind, row in by_kind.items()} == {
        "claim_form": True,
        "letter": True,
        "inspection_photo": False,
    }
    form = by_kind["claim_form"]
    assert form["claim_numbers"] == ["CLM-2025-00017"]
    assert form["policy_numbers"] == ["POL-2024-123456"]
    assert (form["dates"], form["amounts"]) == (
        [date(2025, 2, 28)],
        [Decimal("1250.50"), 80],
    )
    assert form["emails"] == ["kim.lee@mail.example.test"]
    assert form["phones"] == ["+1 (555) 010-0199"]
    assert ". Water entered on" in form["searchable_text"]
    assert list(
        index_by_key(search(parsed_df, "searchable_text", ["water"]), "kind")
    ) == ["claim_form"]


def test_stored_documents_are_parsed_without_data_loss(spark, medium_dir):
    parsed = index_by_key(queries.document_parsing(spark, medium_dir), "doc_id")
    documents = read_rows(medium_dir, "documents")
    assert len(parsed) == len(documents)
    for document in documents:
        tokens, row = (document["text"] or "").split(), parsed[document["doc_id"]]
        assert row["searchable_text"].split() == tokens
        emails = {
            token for token in tokens if re.fullmatch(r"[\w.]+@\w+(\.\w+)+", token)
        }
        assert emails <= set(row["emails"])
    assert any(row["emails"] for row in parsed.values())
    assert any(row["phones"] for row in parsed.values())


def test_parse_documents_extracts_text_or_reports_reason_in_status(spark, tmp_path):
    # Synthetic files, some deliberately corrupted.
    text = "Dégât CLM-2025-00017"
    files = {
        "latin": (text.encode("latin-1"), "parsed", text),
        "wide": (text.encode("utf-16"), "parsed", text),
        "marked": (text.encode("utf-8-sig"), "parsed", text),
        "damaged": (text.encode() + b"\0\xff", "parsed", text + " \ufffd"),
        "about_pdf": (b"%PDF files follow", "parsed", "%PDF files follow"),
        "blank": (b" \n", "empty", ""),
        "photo": (b"\x89PNG\r\n", "needs_ocr", ""),
        "pdf": (b"%PDF-1.7\n1 0 obj <<>> endobj", "unsupported_format", ""),
        "archive": (b"PK\3\4" + bytes(20), "unsupported_format", ""),
        "cut": (text.encode("utf-16")[:-1], "unsupported_format", ""),
    }
    for name, (content, *_) in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "file").write_bytes(content)
    parsed = index_by_key(
        parse_documents(read_documents(spark, str(tmp_path))), "source"
    )
    actual = {
        name: (row["status"], row["searchable_text"]) for name, row in parsed.items()
    }
    assert actual == {name: test_case[1:] for name, test_case in files.items()}


def test_document_scoring_excludes_documents_without_tokens_from_corpus(spark, book):
    texts = ["Heat, heat and rent", "heater on", None, "..."]
    data_dir = book(
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    )
    (row,) = to_dicts(
        queries.document_search(spark, data_dir, ["HEAT", "heat", "rent", "absent"])
    )
    assert (row["doc_id"], row["terms_matched"], row["hit_count"]) == (0, 2, 3)
    assert row["score"] == pytest.approx(math.log(2) * 2.2 * (2 / 3.5 + 1 / 2.5))
    assert queries.document_search(spark, data_dir, []).isEmpty()
