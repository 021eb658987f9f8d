"""Permissive page parsing and corrupt-page detection on literal bodies."""

import pytest

from snapfeed.sources.json_pages import corrupt_pages, parse_records

GOOD = '{"transaction_id":"T1","user_id":1,"quantity":2,"price_per_unit":1.5}'


def pages(spark, bodies):
    return spark.createDataFrame([(i, 1, b) for i, b in enumerate(bodies)], "request_id long, attempt int, body string")


@pytest.mark.parametrize(
    "body,records,corrupt",
    [
        (f"[{GOOD},{GOOD}]", 2, False),
        (GOOD, 1, False),
        ("[]", 0, False),
        ("", 0, True),
        ("   ", 0, True),
        (None, 0, True),
        ("<html><body>502</body></html>", 0, True),
        (f"[{GOOD},", 0, True),
        (f"[{GOOD},null]", 0, True),
        ("[1,2]", 0, True),
        (f"{GOOD}\n{GOOD}", 0, True),
        (f"{GOOD},{GOOD}", 0, True),
        ("null", 0, True),
        ('"text"', 0, True),
    ],
)
def test_body_shapes(spark, body, records, corrupt):
    df = pages(spark, [body])
    assert parse_records(df, ["request_id", "attempt"]).count() == records
    assert corrupt_pages(df, ["request_id", "attempt"]).count() == (1 if corrupt else 0)


def test_field_rules(spark):
    # Made-up records exercising wrong types, wrong case and unknown fields.
    body = (
        '[{"transaction_id":12,"user_id":"3","quantity":1.5,"price_per_unit":"$4.50","is_returned":"true",'
        '"Quantity":4,"coupon_code":"X","product_category":"  pad "},'
        '{"transaction_id":"T2","user_id":2147483648,"quantity":3,"price_per_unit":2,"is_returned":true}]'
    )
    rows = parse_records(pages(spark, [body]), ["request_id"]).orderBy("record_index").collect()
    first, second = rows
    assert first.record_index == 0 and first.transaction_id == "12"
    assert first.user_id is None and first.quantity is None and first.price_per_unit is None
    assert first.is_returned is None and first.product_category == "  pad "
    assert second.user_id is None and second.quantity == 3 and second.price_per_unit == 2.0 and second.is_returned


def test_text_after_the_page_makes_it_corrupt(spark):
    # Broken pages made up for this test.
    record = '{"transaction_id": "a", "price_per_unit": 1.5}'
    bodies = [f"[{record}]]", f"{record}]", f"[{record}]],[[1", f"[{record}]", record]
    pages = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    assert sorted(r.n for r in parse_records(pages, ["n"]).collect()) == [3, 4]
    assert sorted(r.n for r in corrupt_pages(pages, ["n"]).collect()) == [0, 1, 2]


def test_non_numeric_words_are_no_prices(spark):
    pages = spark.createDataFrame([('[{"price_per_unit": "NaN"}, {"price_per_unit": "Infinity"}]',)], "body string")
    assert [r.price_per_unit for r in parse_records(pages, []).collect()] == [None, None]


def test_text_fields_keep_strings_and_numbers_only(spark):
    # Made-up records: the words "true" and "[x]" as strings, and values of other JSON types.
    body = (
        '[{"transaction_id": "true", "product_id": true, "product_category": {"a": 1}, "payment_method": [1], "quantity": 2},'
        ' {"transaction_id": 7, "product_id": "[x]", "product_category": null}]'
    )
    first, second = parse_records(pages(spark, [body]), []).orderBy("record_index").collect()
    assert (first.transaction_id, first.product_id, first.product_category, first.payment_method, first.quantity) == ("true", None, None, None, 2)
    assert (second.transaction_id, second.product_id, second.product_category) == ("7", "[x]", None)


def test_numbers_in_text_fields_stay_as_written(spark):
    # Made-up records; the strings look like fields with numbers, and the broken numbers must not be repaired.
    numbers = ["1.50", "1E3", "-0", "0", "12", "-1.0e+2", "1e999", "123456789012345678901234567890", "0.10000000000000000000001"]
    records = ",".join(f'{{"transaction_id" : {n} ,"price_per_unit":1.50,"product_id":"\\"transaction_id\\":1.50,","quantity":{i}}}' for i, n in enumerate(numbers))
    rows = parse_records(pages(spark, [f"[{records}]"]), []).orderBy("record_index").collect()
    assert [r.transaction_id for r in rows] == numbers
    assert {(r.price_per_unit, r.product_id) for r in rows} == {(1.5, '"transaction_id":1.50,')}
    broken = ['{"transaction_id": 1.5, "product_id": 01.5}', '{"transaction_id": 1.5, "product_id": 1.}', '{"transaction_id": 1.50']
    assert corrupt_pages(pages(spark, broken), ["request_id"]).count() == 3
