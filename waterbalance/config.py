"""Constants shared by the jobs."""

# Countries of the standard report, as the two-letter codes the station
# names carry (PO and SP are the archive's codes, not ISO ones).
DEFAULT_COUNTRIES = ("FR", "HU", "IT", "NL", "PL", "PO", "SP")

# Rain arrives in millimetres, crop water use in inches.
MM_PER_INCH = 25.4

# The month-to-date frame: the current date and the 30 days before it.
ROLLING_DAYS = 30

# Columns the ingest keeps from a station file, in output order.
RAW_COLUMNS = ("station", "date", "latitude", "longitude", "elevation", "name", "prcp")

# Header names of the needed columns in a station CSV file, in the order above.
NEEDED_HEADER_NAMES = ("STATION", "DATE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME", "PRCP")

# Other header names a station file is expected to carry.
KNOWN_OPTIONAL_HEADER_NAMES = (
    "PRCP_ATTRIBUTES", "AWND", "SNOW", "SNWD", "TAVG",
    "TMAX", "TMAX_ATTRIBUTES", "TMIN", "TMIN_ATTRIBUTES",
)

# Largest lookup (rows) that is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 2_000_000
