"""Schemas and column names for the rating data, and the model's feature list."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BASE_TABLES = ("ratings", "movies", "users")

# The catalogue's genres, in the order of their flag columns.
GENRES = (
    "action",
    "adventure",
    "animation",
    "children",
    "comedy",
    "crime",
    "documentary",
    "drama",
    "fantasy",
    "film_noir",
    "horror",
    "musical",
    "mystery",
    "romance",
    "sci_fi",
    "thriller",
    "war",
    "western",
)
GENRE_FLAGS = tuple(f"is_{genre}" for genre in GENRES)

# The rating scale, and the lowest rating that counts as a like.
MIN_RATING = 1
MAX_RATING = 5
LIKE_THRESHOLD = 4

# Class names for labels 0 and 1, and the numeric gender encoding.
CLASS_NAMES = ("not_liked", "liked")
GENDER_CODES = {"M": 1, "F": 0}

# The model's 28 features, in feature vector order.
USER_PROFILE = ("user_avg_rating", "user_rating_std", "user_num_ratings")
MOVIE_PROFILE = ("movie_avg_rating", "movie_rating_std", "movie_num_ratings")
FEATURES = (
    *USER_PROFILE,
    *MOVIE_PROFILE,
    "age",
    "gender_encoded",
    "genre_match_score",
    "rating_diff",
    *GENRE_FLAGS,
)

SECONDS_PER_DAY = 86_400

# Key column of each entity that a rating references.
SUBJECT_KEYS = {"user": "user_id", "movie": "item_id"}

RATINGS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("rating", IntegerType()),
        StructField("rated_ts", LongType()),
    ]
)

MOVIES = StructType(
    [
        StructField("item_id", LongType()),
        StructField("title", StringType()),
        StructField("release_date", StringType()),
        StructField("video_release_date", StringType()),
        StructField("info_url", StringType()),
        StructField("is_unknown", IntegerType()),
        *(StructField(flag, IntegerType()) for flag in GENRE_FLAGS),
    ]
)

USERS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("age", IntegerType()),
        StructField("gender", StringType()),
        StructField("occupation", StringType()),
        StructField("zip_code", StringType()),
    ]
)

RATING_FEED = StructType(
    [
        StructField("event_id", LongType()),
        *RATINGS.fields,
        StructField("received_at", TimestampNTZType()),
    ]
)
