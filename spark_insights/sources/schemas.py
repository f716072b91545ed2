"""Fixed input schemas of the analytics tables.

Reading with an explicit schema avoids inference passes and makes type
drift an error instead of a silent change.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT, MONEY = T.TimestampNTZType(), T.DateType(), T.DecimalType(18, 2)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS = {
    "user_info": _schema(("user_id", L), ("user_start_date", DT), ("country", S), ("timezone", S),
                         ("payer_segment", I), ("platform", S)),
    "visits": _schema(("user_id", L), ("region", S), ("device", S), ("channel", S),
                      ("session_start", TS), ("session_end", TS)),
    "purchases": _schema(("user_id", L), ("event_dt", TS), ("revenue", MONEY)),
    "costs": _schema(("dt", DT), ("channel", S), ("costs", MONEY)),
    "transactions": _schema(("transaction_id", L), ("user_id", L), ("event_date", DT), ("product_id", I),
                            ("product_name", S), ("revenue", MONEY), ("quantity", I)),
    "users_touches": _schema(("user_id", L), ("touch_date", DT), ("channel", S)),
    "all_events": _schema(("user_id", L), ("event_time", TS), ("event_name", S), ("user_properties", S),
                          ("event_properties", S), ("app_version", S), ("platform", S), ("country", S)),
    "ab_results": _schema(("user_id", L), ("version", S), ("sum_gamerounds", I), ("retention_1", B),
                          ("retention_7", B)),
    "taxi_orders": _schema(("zone_id", L), ("datetime", TS), ("num_orders", I)),
    "autos": _schema(("date_crawled", TS), ("vehicle_type", S), ("registration_year", I), ("gearbox", S),
                     ("power", I), ("model", S), ("kilometer", I), ("registration_month", I), ("fuel_type", S),
                     ("brand", S), ("repaired", S), ("date_created", TS), ("number_of_pictures", I),
                     ("postal_code", S), ("last_seen", TS), ("price", I)),
    "listings": _schema(("total_images", I), ("last_price", D), ("total_area", D), ("first_day_exposition", TS),
                        ("rooms", I), ("ceiling_height", D), ("floors_total", I), ("living_area", D), ("floor", I),
                        ("is_apartment", B), ("kitchen_area", D), ("balcony", I), ("locality_name", S),
                        ("airports_nearest", D), ("city_centers_nearest", D), ("parks_around3000", I),
                        ("parks_nearest", D), ("ponds_around3000", I), ("ponds_nearest", D),
                        ("days_exposition", I)),
    "market": _schema(("id", L), ("activity", S), ("service", S), ("allow_messages", S), ("marketing_6m", D),
                      ("marketing_current", I), ("tenure_days", I), ("promo_share", D), ("category", S),
                      ("categories_per_visit", I), ("unpaid_items", I), ("errors", I), ("pages_per_visit", I)),
    "events": _schema(("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", D),
                      ("props", S)),
    "orders": _schema(("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
                      ("o_orderdate", TS), ("o_orderpriority", S)),
    "lineitem": _schema(("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
                        ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
                        ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", TS)),
    "customer": _schema(("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D),
                        ("c_mktsegment", S)),
    "ad_log": _schema(("entry_id", L), ("entry_time", TS), ("action", S), ("campaign_id", L), ("campaign_name", S),
                      ("impressions", L), ("clicks", L), ("spend", MONEY), ("revenue", MONEY)),
    "talks": _schema(("talk_id", L), ("title", S), ("film_date", DT), ("duration", I), ("views", L), ("main_tag", S),
                     ("speaker_id", L), ("laughter_count", I), ("applause_count", I), ("language", S), ("event_id", L),
                     ("rating", D), ("event", S), ("country", S), ("speaker_name", S), ("speaker_occupation", S)),
    "venues": _schema(("venue_id", L), ("name", S), ("category", S), ("address", S), ("district", S), ("hours", S),
                      ("lat", D), ("lng", D), ("rating", D), ("avg_bill", S), ("chain", I), ("seats", I)),
    "herd": _schema(("cow_id", L), ("milk_yield", I), ("feed_units", S), ("raw_protein", I), ("sugar_protein", S),
                    ("breed", S), ("pasture", S), ("sire_breed", S), ("sire_name", S), ("fat", S), ("protein", S),
                    ("taste", S), ("age", S)),
}

# JSON payloads of the game event log; every scalar arrives as text.
USER_PROPERTIES = T.StructType([
    T.StructField("segments", T.StructType([
        T.StructField("gaming_skill", S), T.StructField("payer_segment", S)])),
    T.StructField("timezone", S),
    T.StructField("channels_touch", T.ArrayType(S)),
    T.StructField("first_install_date", S),
])

EVENT_PROPERTIES = T.StructType([
    T.StructField("transaction", T.StructType([
        T.StructField("revenue", S), T.StructField("quantity", S), T.StructField("product_id", S),
        T.StructField("product_name", S), T.StructField("transaction_id", S)])),
    T.StructField("errors", S), T.StructField("attempt", S), T.StructField("level_number", S),
    T.StructField("level_hardness", S), T.StructField("currency_spent_clues", S),
    T.StructField("currency_spent_lives", S),
])
