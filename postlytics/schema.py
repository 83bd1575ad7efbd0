"""Fixed schemas of the inputs and results.

Nothing is inferred from data: streaming sources need a schema up front, and
a fixed schema keeps batch and streaming plans identical.
"""

from pyspark.sql import types as T

# One row per delivery of a post.
POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType(), False),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("lang", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("screen_name", T.StringType(), True),
        T.StructField("user_name", T.StringType(), True),
        T.StructField("followers_count", T.LongType(), True),
    ]
)

POST_COLUMNS = [f.name for f in POSTS_SCHEMA.fields]

# One row per record read from a message topic.
FEED_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("topic_partition", T.IntegerType(), False),
        T.StructField("record_offset", T.LongType(), False),
        T.StructField("record_ts", T.TimestampType(), False),
        T.StructField("value", T.StringType(), True),
    ]
)

# One row per analysis request.
TRACKED_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("terms", T.StringType(), True),
        T.StructField("mode", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), False),
    ]
)

# Analysis modes a request may ask for, as the job's command line names them.
MODE_POPULAR_HASHTAGS = "HASHTAGS_MAIS_POPULARES"
MODE_HASHTAGS_BY_HOUR = "HASHTAGS_POR_HORA"
MODE_TOP_FOLLOWERS = "USUARIOS_COM_MAIS_SEGUIDORES"
KNOWN_MODES = (MODE_POPULAR_HASHTAGS, MODE_HASHTAGS_BY_HOUR, MODE_TOP_FOLLOWERS)

# Key of the single leaderboard row in the result store.
LEADERBOARD_ID = "top5"
