"""Column names and types for the play logs."""

ID = "obs_id"
IS_TEST = "is_test"
USER = "username"
TIME = "ts"
OFFLINE_TIME = "offline_timestamp"
OUTCOME = "reason_end"
PLATFORM = "platform"
COUNTRY = "conn_country"
IP_ADDRESS = "ip_addr"
ARTIST_NAME = "master_metadata_album_artist_name"
TRACK = "track_uri"
EPISODE = "episode_uri"

TARGET = "target"
FOLD = "fold"
SCORE = "pred_proba"
SOURCE_ORDER = "src_order"

# Default number of cross-validation folds.
NUM_FOLDS = 5

# Ids are only unique within a log, so the composite key includes the source log.
PLAY_KEY = (ID, IS_TEST)

# The outcome that counts as a skip: the user pressed the forward button.
SKIP_OUTCOME = "fwdbtn"

# Categorical columns describing the playback context and the content played.
CONTEXT_COLUMNS = (PLATFORM, COUNTRY, IP_ADDRESS)
CONTENT_COLUMNS = (
    "master_metadata_track_name",
    ARTIST_NAME,
    "master_metadata_album_album_name",
    TRACK,
    "episode_name",
    "episode_show_name",
    EPISODE,
    "audiobook_title",
    "audiobook_uri",
    "audiobook_chapter_uri",
    "audiobook_chapter_title",
)
CATEGORY_COLUMNS = (*CONTEXT_COLUMNS, *CONTENT_COLUMNS)
FLAG_COLUMNS = ("shuffle", "offline", "incognito_mode")

# The 22-column raw log schema, before timestamps are parsed.
LOG_TYPES = {
    ID: "bigint",
    USER: "string",
    TIME: "string",
    OFFLINE_TIME: "bigint",
    OUTCOME: "string",
    **dict.fromkeys(CATEGORY_COLUMNS, "string"),
    **dict.fromkeys(FLAG_COLUMNS, "boolean"),
}
