"""Edge cases of the column functions, on rows built here."""

from pyspark.sql import functions as F

from shelfmark.functions import books, display, links, text


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


def test_clean_text_collapses_then_strips_edge_punctuation(spark):
    assert one(spark, text.clean_text("v"), "  Data\n  mining. ") == "Data mining"
    assert one(spark, text.clean_text("v"), "Algorithms /") == "Algorithms "
    assert one(spark, text.clean_text("v"), "...") == ""
    assert one(spark, text.clean_text("v"), None) == ""
    assert one(spark, text.clean_text("v"), ". . .") == " . "
    assert one(spark, text.clean_text("v"), "a  b\x1cc") == "a b c"


def test_match_key_ignores_case_spacing_and_curly_quotes(spark):
    assert one(spark, text.match_key("v"), "  The “Best”  Book ") == "the best book"
    assert one(spark, text.match_key("v"), None) == ""


def test_lookup_request(spark):
    df = spark.createDataFrame([("Optics", "Rao"), ("Optics", "")], "t string, a string")
    got = [r[0] for r in df.select(books.lookup_request("t", "a")).collect()]
    assert got == ["intitle:Optics+inauthor:Rao", "intitle:Optics"]


def test_extract_isbn_takes_the_last_of_a_type(spark):
    ids = [("ISBN_13", "a"), ("OTHER", "b"), ("ISBN_13", "c")]
    df = spark.createDataFrame([(ids,), (None,), ([],)], "ids array<struct<type: string, identifier: string>>")
    got = df.select(books.extract_isbn("ids", "ISBN_13").alias("i13"),
                    books.extract_isbn("ids", "ISBN_10").alias("i10")).collect()
    assert [(r.i13, r.i10) for r in got] == [("c", None), (None, None), (None, None)]


def test_join_list(spark):
    df = spark.createDataFrame([(["A", "B"],), ([],), (None,), (["A", None, "C"],)], "v array<string>")
    assert [r[0] for r in df.select(books.join_list("v")).collect()] == ["A, B", "", None, "A, C"]


def test_document_text_and_id(spark):
    df = spark.createDataFrame([(5, "T", "", None, None, None, "", None)],
                               "id bigint, title string, subtitle string, authors string, categories string, "
                               "description string, isbn_13 string, google_id string")
    row = df.select(books.document_text().alias("d"), books.document_id().alias("k")).first()
    assert row.d == "Title: T"
    assert row.k == "5"


def test_snippet_escape_and_category(spark):
    assert one(spark, display.snippet("v"), "x" * 250) == "x" * 250
    assert one(spark, display.snippet("v"), "x" * 251) == "x" * 250 + "..."
    assert one(spark, display.escape_html("v"), "a&amp;<b>\"'") == "a&amp;amp;&lt;b&gt;&quot;&#x27;"
    assert one(spark, display.primary_category("v"), "Body, Mind, Health") == "Body"
    assert one(spark, display.primary_category("v"), "") == "General"


def test_shelf_parameter_keeps_fragment(spark):
    assert one(spark, links.shelf_parameter("v"), "/x?shelfnumber=12&x=1") == "12"
    assert one(spark, links.shelf_parameter("v"), "/x?op=view&shelfnumber=245#top") == "245#top"
    assert one(spark, links.shelf_parameter("v"), "/x?shelfnumber=") == ""
    assert one(spark, links.shelf_parameter("v"), "/new-arrivals.html") is None


def test_like_contains_folds_ascii_only(spark):
    df = spark.createDataFrame([("ABC", "a_c"), ("École", "école"), ("a\\b", "a\\b"),
                                ("50% off", "0%o"), ("abc", "a%")], "t string, q string")
    got = [r[0] for r in df.select(text.like_contains("t", F.col("q"))).collect()]
    assert got == [True, False, True, True, True]
