"""Parsing payloads, extracting fields, filtering and flattening crew entries."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedkeeper.layout import CREW_LAYOUT as L
from feedkeeper.operators.records import extract_crew, extract_header, parse_messages
from feedkeeper.plans.stage import crew_rows, stage_deliveries
from feedkeeper.sources.messages import spread_messages
from tests.helpers import crew_xml, feed_df, message

RIDE = {"Rank_No": "S004", "Rank_Name": "航班任务搭机", "Fjs_Order": "0"}


def _rows(spark, messages, limits=None):
    st = stage_deliveries(feed_df(spark, messages), limits or {})
    return st, crew_rows(st)


def test_sample_message(spark):
    msg = message(crew=[
        crew_xml(Id_No="A", Rank_No="S001", Op_Time="t-crew"),
        crew_xml(Id_No="B", **RIDE),
        crew_xml(Id_No="C", Rank_No="S004", Rank_Name="航班任务搭机", Fjs_Order="1"),
    ])
    st, rows = _rows(spark, [("m1", msg, 0)])
    got = rows.orderBy("crew_pos").collect()
    assert [(r.id_no, r.crew_pos) for r in got] == [("A", 0), ("C", 2)]
    assert all(r.op_time == "t-flight" for r in got)
    assert got[0].staff_name is None and got[0].carrier is None
    assert st.select("status", "reason").first() == (1, None)


def test_text_rules(spark):
    flight = "<Carrier>Z</Carrier><Carrier>Q</Carrier><Flight_No type=\"ICAO\"> 007 </Flight_No><Ac_Type/>"
    entry = "<PolitInfo><Id_No>A&amp;B</Id_No><Staff_Name>  x  </Staff_Name><Post></Post></PolitInfo>"
    st, rows = _rows(spark, [("m1", message(crew=[entry], extra_flight=flight), 0)])
    r = rows.first()
    assert r.carrier == "ZQ"
    assert r.flight_no == " 007 "
    assert r.ac_type is None
    assert r.id_no == "A&B"
    assert r.staff_name == "  x  "
    assert r.post is None
    st2 = st.select("ac_type", "carrier").first()
    assert st2.ac_type == "" and st2.carrier == "ZQ"


def test_two_crew_blocks_in_order_and_namespaces(spark):
    payload = (
        '<ns:Root xmlns:ns="urn:x"><ns:SysInfo><ns:MessageSequenceID>7</ns:MessageSequenceID></ns:SysInfo>'
        "<ns:FlightInfo><ns:Flight_Id>F</ns:Flight_Id></ns:FlightInfo>"
        "<ns:CrewInfo><ns:PolitInfo><ns:Id_No>a</ns:Id_No></ns:PolitInfo></ns:CrewInfo>"
        "<ns:CrewInfo><ns:PolitInfo><ns:Id_No>b</ns:Id_No></ns:PolitInfo>"
        "<ns:PolitInfo><ns:Id_No>c</ns:Id_No></ns:PolitInfo></ns:CrewInfo></ns:Root>"
    )
    msg = f"<M><TopicData><![CDATA[{payload}]]></TopicData></M>"
    _, rows = _rows(spark, [("m1", msg, 0)])
    got = [(r.crew_pos, r.id_no, r.messagesequenceid) for r in rows.orderBy("crew_pos").collect()]
    assert got == [(0, "a", "7"), (1, "b", "7"), (2, "c", "7")]


def test_filter_needs_all_three_tests(spark):
    import itertools

    entries = []
    for i, bits in enumerate(itertools.product([True, False], repeat=3)):
        vals = {k: (v if on else v + "x") for (k, v), on in zip(RIDE.items(), bits)}
        entries.append(crew_xml(Id_No=f"i{i}", **vals))
    entries.append(crew_xml(Id_No="near0", Rank_No="S004", Rank_Name="航班任务搭机", Fjs_Order="00"))
    entries.append(crew_xml(Id_No="near1", Rank_No="S004", Rank_Name="航班任务搭机", Fjs_Order=" 0"))
    entries.append(crew_xml(Id_No="missing", Rank_No="S004", Rank_Name="航班任务搭机"))
    _, rows = _rows(spark, [("m1", message(crew=entries), 0)])
    kept = {r.id_no for r in rows.collect()}
    assert kept == {f"i{i}" for i in range(1, 8)} | {"near0", "near1", "missing"}


def test_no_crew_or_all_filtered_gives_no_rows_and_success(spark):
    msgs = [("m1", message(crew=[]), 0), ("m2", message(crew=[crew_xml(Id_No="B", **RIDE)]), 1)]
    st, rows = _rows(spark, msgs)
    assert rows.count() == 0
    assert sorted(st.select("message_id", "status").collect()) == [("m1", 1), ("m2", 1)]


def test_bad_xml_and_envelope_reasons(spark):
    good = message(crew=[crew_xml(Id_No="A")])
    cut = good.replace("</Root>", "")
    msgs = [("ok", good, 0), ("cut", cut, 1), ("none", "<Msg>no markers</Msg>", 2), ("empty", b"", 3)]
    st, _ = _rows(spark, msgs)
    got = dict((r.message_id, (r.status, r.reason)) for r in st.collect())
    assert got == {"ok": (1, None), "cut": (-1, "xml"), "none": (-1, "envelope")}


def test_plan_parses_once(spark):
    st, rows = _rows(spark, [("m1", message(crew=[crew_xml(Id_No="A")]), 0)])
    for df in (rows, st.where(F.col("status") == 1)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_xml(") == 1
        assert plan.count("split(") == 3


def test_columns_are_the_stored_layout(spark):
    _, rows = _rows(spark, [("m1", message(crew=[crew_xml(Id_No="A")]), 0)])
    assert rows.columns == ["message_id", "crew_pos"] + L.text_columns
    assert len(L.text_columns) == 41


def test_content_after_the_root_is_not_well_formed(spark):
    payloads = {"<R><a>1</a></R>": True, "<R/>": True, "<R/> <!-- end --> <?p x?>\n": True, "<?xml version='1.0'?><R></R >": True,
                "<Crew><CrewInfo/></Crew>": True, "<R></R>junk": False, "<R></R><R></R>": False, "<R></R></MsgBody>": False,
                "<R/><x>": False, "<R>": False, "": False}
    df = spark.createDataFrame([(p,) for p in payloads] + [(None,)], "payload string")
    got = {r.payload: r.xml_ok for r in parse_messages(df).select("payload", "xml_ok").collect()}
    assert got == payloads | {None: False}


def test_element_names_match_exactly(spark):
    xml = ("<R><SYSINFO><MessageSequenceID>9</MessageSequenceID></SYSINFO>"
           "<SysInfo><MessageSequenceID>1</MessageSequenceID><messagesequenceid>7</messagesequenceid></SysInfo></R>")
    row = extract_header(parse_messages(spark.createDataFrame([(xml,)], "payload string"))).first()
    assert row.xml_ok and row.messagesequenceid == "1"


def test_fields_with_child_elements_give_their_text(spark):
    fields = {"a<b x='1>2'>c<i>d</i></b>e<br/>f": "acdef", "1 &lt;b&gt; 2 &#60;i> <u>3</u>": "1 <b> 2 <i> 3",
              "<![CDATA[<p>x</p> < ]]><b>y</b>": "<p>x</p> < y", "A&amp;lt;B": "A&lt;B"}
    payloads = [(f"<R><SysInfo><MessageSequenceID>{f}</MessageSequenceID></SysInfo>"
                 f"<CrewInfo><PolitInfo><Id_No>{f}</Id_No></PolitInfo></CrewInfo></R>", text) for f, text in fields.items()]
    df = extract_crew(extract_header(parse_messages(spark.createDataFrame(payloads, "payload string, text string"))))
    got = df.select("text", "messagesequenceid", "crew.id_no", "xml_ok").collect()
    assert len(got) == len(fields)
    assert all(r.xml_ok and r.messagesequenceid == r.text and r.id_no == [r.text] for r in got)
    cut = "<R><SysInfo><MessageSequenceID>a<b>c</MessageSequenceID></SysInfo></R>"
    assert not parse_messages(spark.createDataFrame([(cut,)], "payload string")).first().xml_ok


def test_root_may_hold_its_own_name_and_follow_a_comment(spark):
    whole = ["<!-- <old> --><R><SysInfo/>a</R>", "<R><R>a</R><SysInfo/></R>", "<R>a<!-- </R> --></R>", "<R><Rx>a</Rx></R>",
             "<R><R>a</R></R> <!-- </R> -->\n<?p x?>", "<?xml version='1.0'?>\n<R a='1'><R/>a</R >  ", "\ufeff<R>a</R>"]
    broken = ["<R>a</R><R>b</R>", "<R><R>a</R></R><R/>", "<R>a</R><X/></R>", "<R/>x", "<R><R>a</R>"]
    rows = spark.createDataFrame([(p,) for p in whole + broken], "payload string")
    got = {r.payload: r.xml_ok for r in parse_messages(rows).select("payload", "xml_ok").collect()}
    assert got == dict.fromkeys(whole, True) | dict.fromkeys(broken, False)


def test_messages_are_dealt_into_several_parts_for_each_core(spark):
    messages = [(f"m{i}", message(seq=str(i)), i) for i in range(1000)]
    sizes = spread_messages(feed_df(spark, messages)).rdd.glom().map(len).collect()
    assert len(sizes) >= 4 * spark.sparkContext.defaultParallelism
    assert sum(sizes) == 1000 and max(sizes) < 100
