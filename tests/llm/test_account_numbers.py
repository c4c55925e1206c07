"""Account numbers with other capital words or numbers after them."""

from sessionlake.llm.personal_data import find_personal_data


def test_account_numbers_end_where_their_country_says(spark):
    # well-known sample numbers, no real accounts
    numbers = {"DE89 3704 0044 0532 0130 00": " BIC COBADEFF", "DE89370400440532013000": " EUR 500",
               "GB82 WEST 1234 5698 7654 32": " GB82 WEST", "NO93 8601 1117 947": " 12", "MT84MALT011000012345MTLCAST001S": " A"}
    rows = [(f"to {number}{after}",) for number, after in numbers.items()]
    found = {r.text: [r.text[s.start:s.end] for s in r.spans if s.kind == "iban"]
             for r in find_personal_data(spark.createDataFrame(rows, "text string")).collect()}
    assert found == {f"to {number}{after}": [number] for number, after in numbers.items()}
