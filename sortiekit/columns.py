"""Column-name presets for the mission-record schema.

Every operator takes column names as parameters; these constants are the
names used by the mission-record tables and the two classifier presets.
"""

RECORD_ID = "record_id"
LOADED_AT = "loaded_at"
MISSION_DATE = "MSNDATE"
COUNTRY = "COUNTRYFLYINGMISSION"
TAKEOFF = "TAKEOFFLOCATION"
AIRCRAFT = "VALID_AIRCRAFT_ROOT"
MISSION_FUNCTION = "MFUNC_DESC"
WEAPON_TYPE = "WEAPONTYPE"
WEAPON_COUNT = "NUMWEAPONSDELIVERED"
WEAPON_UNIT_WEIGHT = "WEAPONTYPEWEIGHT"
LOADED_WEIGHT = "WEAPONSLOADEDWEIGHT"
LATITUDE = "TGTLATDD_DDD_WGS84"
LONGITUDE = "TGTLONDDD_DDD_WGS84"
TARGET_TYPE = "TGTTYPE"
FLIGHT_HOURS = "FLTHOURS"
PERIOD_OF_DAY = "PERIODOFDAY"

# The 13 text columns of a delivered CSV file, in output order.
CSV_RECORD_COLUMNS = [
    RECORD_ID, MISSION_DATE, COUNTRY, AIRCRAFT, WEAPON_TYPE, WEAPON_COUNT,
    WEAPON_UNIT_WEIGHT, LOADED_WEIGHT, LATITUDE, LONGITUDE, TARGET_TYPE,
    FLIGHT_HOURS, PERIOD_OF_DAY,
]

# Feature order of the aircraft model: country, target type, weapon type,
# flight hours, period of day, loaded weight.
AIRCRAFT_FEATURES = [COUNTRY, TARGET_TYPE, WEAPON_TYPE, FLIGHT_HOURS, PERIOD_OF_DAY, LOADED_WEIGHT]

# Feature order of the target-type model: country, aircraft, weapon type,
# flight hours, period of day, loaded weight.
TARGET_TYPE_FEATURES = [COUNTRY, AIRCRAFT, WEAPON_TYPE, FLIGHT_HOURS, PERIOD_OF_DAY, LOADED_WEIGHT]

# The seven model columns: the aircraft label and its six features.  Both
# models use the same seven columns to define a complete case.
MODEL_COLUMNS = [AIRCRAFT] + AIRCRAFT_FEATURES
