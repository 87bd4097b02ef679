"""Rule tables and lookup values, held as plain data.

Each table is stated once, in the order the published rules try it, so that
"first listed wins" and "longest wins" decisions are reproducible.  Operators
compile these lists into Spark column expressions or small literal
DataFrames; nothing here touches Spark.
"""

from __future__ import annotations

# Region codes of the five regional grid bodies, in the order path tokens are tried.
REGION_CODES = ["NRLDC", "WRPC", "ERLDC", "SRPC", "NERPC"]

# Region code -> profile name used by the regional rules.
REGION_PROFILE = {
    "NRLDC": "north",
    "ERLDC": "east",
    "WRPC": "west",
    "SRPC": "south",
    "NERPC": "northeast",
}

# Formats of landed objects that ingestion can read.
RAW_FORMATS = ["zip", "csv", "xls", "xlsx"]

# ---------------------------------------------------------------------------
# Settlement rename dictionary: published header -> canonical column.
# Exact spelling first; headers are also compared with line breaks as spaces
# and runs of spaces folded.  The two rate headers with a line break inside
# are the intended spellings of the published sheets.
SETTLEMENT_RENAMES = [
    ("Date", "date"),
    ("Time", "time"),
    ("Block", "block"),
    ("Station_Name", "station_raw"),
    ("Processing_Date", "processed_at"),
    ("Region", "region"),
    ("Sheet_Name", "sheet"),
    ("Source_File", "source_file"),
    ("Freq(Hz)", "freq_hz"),
    ("Freq (Hz)", "freq_hz"),
    ("Actual (MWH)", "actual_mwh"),
    ("Schedule (MWH)", "schedule_mwh"),
    ("SRAS (MWH)", "sras_mwh"),
    ("Deviation(MWH)", "deviation_mwh"),
    ("Deviation (MWH)", "deviation_mwh"),
    ("Deviation (%)", "deviation_pct"),
    ("DSM Payable (Rs.)", "dsm_payable_rs"),
    ("DSM Receivable (Rs.)", "dsm_receivable_rs"),
    ("Normal Rate (p/Kwh)", "normal_rate_p_per_kwh"),
    ("Normal DSM Rate \nApplicable (p/KWH)", "normal_rate_p_per_kwh"),
    ("Reference DSM Rate \nApplicable (p/KWH)", "reference_dsm_rate_p_per_kwh"),
    ("Wt. Avg. Hybrid Rate (p/Kwh)", "wt_avg_hybrid_rate_p_per_kwh"),
    ("Wt.Avg. DSM Rate (Hybrid Gen) \nApplicable (p/KWH)", "wt_avg_hybrid_rate_p_per_kwh"),
    ("Variable DSM Rate (ISGS) \nApplicable (p/KWH)", "variable_dsm_rate_isgs_p_per_kwh"),
    ("Contract Rate (RE Gen) \nApplicable (Rs./MWH)", "contract_rate_re_rs_per_mwh"),
    ("HPDAM Ref. Rate (p/Kwh)", "hpdam_ref_rate_p_per_kwh"),
    ("HPDAM Normal Rate (p/Kwh)", "hpdam_normal_rate_p_per_kwh"),
    ("Constituents", "constituents"),
]

# Canonical measure columns of readings and their Spark types.
READING_MEASURES = [
    ("freq_hz", "double"),
    ("actual_mwh", "double"),
    ("schedule_mwh", "double"),
    ("sras_mwh", "double"),
    ("deviation_mwh", "double"),
    ("deviation_pct", "double"),
    ("dsm_payable_rs", "decimal(18,2)"),
    ("dsm_receivable_rs", "decimal(18,2)"),
    ("normal_rate_p_per_kwh", "double"),
    ("reference_dsm_rate_p_per_kwh", "double"),
    ("wt_avg_hybrid_rate_p_per_kwh", "double"),
    ("variable_dsm_rate_isgs_p_per_kwh", "double"),
    ("contract_rate_re_rs_per_mwh", "double"),
    ("hpdam_ref_rate_p_per_kwh", "double"),
    ("hpdam_normal_rate_p_per_kwh", "double"),
]

# ---------------------------------------------------------------------------
# North geography: station key -> state, in the mapper's listed order.
NORTH_STATIONS = [
    ("BHAKRA", "Himachal Pradesh"),
    ("CHAMERA", "Himachal Pradesh"),
    ("CHAMERA-II", "Himachal Pradesh"),
    ("CHAMERA-III", "Himachal Pradesh"),
    ("DEHAR", "Himachal Pradesh"),
    ("KARCHAM", "Himachal Pradesh"),
    ("KOLDAM", "Himachal Pradesh"),
    ("NATHPA", "Himachal Pradesh"),
    ("PARBATI-II", "Himachal Pradesh"),
    ("PARBATI-III", "Himachal Pradesh"),
    ("PONG", "Himachal Pradesh"),
    ("RAMPUR", "Himachal Pradesh"),
    ("SAINJ", "Himachal Pradesh"),
    ("SEWA-II", "Himachal Pradesh"),
    ("SINGOLI", "Himachal Pradesh"),
    ("DULHASTI", "Jammu & Kashmir"),
    ("KISHANGANGA", "Jammu & Kashmir"),
    ("SALAL", "Jammu & Kashmir"),
    ("URI", "Jammu & Kashmir"),
    ("URI-II", "Jammu & Kashmir"),
    ("DHAULIGANGA", "Uttarakhand"),
    ("KOTESHWAR", "Uttarakhand"),
    ("TEHRI", "Uttarakhand"),
    ("TANAKPUR", "Uttarakhand"),
    ("SORANG", "Uttarakhand"),
    ("AURAIYA", "Uttar Pradesh"),
    ("DADRI", "Uttar Pradesh"),
    ("DADRI-II", "Uttar Pradesh"),
    ("RIHAND", "Uttar Pradesh"),
    ("RIHAND-II", "Uttar Pradesh"),
    ("RIHAND-III", "Uttar Pradesh"),
    ("UNCHAHAR-I", "Uttar Pradesh"),
    ("UNCHAHAR-II", "Uttar Pradesh"),
    ("UNCHAHAR-III", "Uttar Pradesh"),
    ("UNCHAHAR-IV", "Uttar Pradesh"),
    ("TANDA-II", "Uttar Pradesh"),
    ("BAIRASIUL", "Madhya Pradesh"),
    ("SINGRAULI", "Madhya Pradesh"),
    ("SCL", "Madhya Pradesh"),
    ("IGSTPS-JHAJJAR", "Haryana"),
    ("RAPPB", "Rajasthan"),
    ("RAPPC", "Rajasthan"),
    ("RAPPD", "Rajasthan"),
    ("ADHPL", "Rajasthan"),
    ("NAPP", "Multi-State"),
    ("BUDHIL", "Himachal Pradesh"),
    ("ANTA", "Rajasthan"),
    ("BARH-I", "Bihar"),
    ("FARAKKA", "West Bengal"),
    ("FARAKKA-III", "West Bengal"),
    ("KAHALGAON-II", "Bihar"),
    ("KAHALGAON1", "Bihar"),
    ("NABINAGAR", "Bihar"),
    ("GANDHAR", "Gujarat"),
    ("KAWAS", "Gujarat"),
    ("KAKRAPAR", "Gujarat"),
    ("MUNDRA_UMPP", "Gujarat"),
    ("KAIGA", "Karnataka"),
    ("KUDGI", "Karnataka"),
    ("KUNDANKULAM", "Tamil Nadu"),
    ("MADRAS", "Tamil Nadu"),
    ("NEYVELI", "Tamil Nadu"),
    ("NLC", "Tamil Nadu"),
    ("SIMHADRI", "Andhra Pradesh"),
    ("SIMHADRI-II", "Andhra Pradesh"),
    ("RAMAGUNDAM", "Telangana"),
    ("RAAMAGUNDAM", "Telangana"),
    ("NTPL", "Telangana"),
    ("KORBA", "Chhattisgarh"),
    ("SIPAT", "Chhattisgarh"),
    ("SASAN", "Madhya Pradesh"),
    ("GADARWARA", "Madhya Pradesh"),
    ("KHARGONE-I", "Madhya Pradesh"),
    ("MOUDA", "Maharashtra"),
    ("SOLAPUR", "Maharashtra"),
    ("DARLIPALI", "Odisha"),
    ("LARA-I", "Odisha"),
    ("BONGAIGAON", "Assam"),
    ("KAMENG", "Arunachal Pradesh"),
    ("MANGDECHU", "Arunachal Pradesh"),
    ("TALA", "Bhutan"),
    ("TALCHER", "Odisha"),
    ("TARAPUR", "Maharashtra"),
    ("TELANGANASTPP", "Telangana"),
    ("VIDHYACHAL", "Madhya Pradesh"),
    ("VINDHYACHAL", "Madhya Pradesh"),
    ("VTPS", "Madhya Pradesh"),
]

# North regional groups and their states, in listed order (first group listing a state wins).
NORTH_GROUPS = [
    ("Northern Hills", ["Himachal Pradesh", "Jammu & Kashmir", "Uttarakhand"]),
    ("Northern Plains", ["Uttar Pradesh", "Haryana"]),
    ("Western", ["Rajasthan", "Gujarat"]),
    ("Central", ["Madhya Pradesh", "Chhattisgarh", "Maharashtra"]),
    ("Eastern", ["West Bengal", "Bihar", "Odisha", "Assam"]),
    ("Southern", ["Karnataka", "Tamil Nadu", "Andhra Pradesh", "Telangana"]),
    ("North Eastern", ["Arunachal Pradesh"]),
    ("Cross-Border", ["Bhutan"]),
    ("Multi-State", ["Multi-State"]),
]

# North name suffixes; only the first one the upper-cased name ends with is removed.
NORTH_SUFFIXES = [" GF", " LF", " RF", " AF", " CRF", " STPS", " STPP", " TPP", " TPS", " HEP", " GS", " NPP"]

# North plant-family rewrites, tried in order after suffix stripping; the first
# rule whose family matches decides the lookup key.
# Fields: where the family is looked for ("base" = suffix-stripped key, "upper" =
# upper-cased name), family tokens (any may match), a token that must also be in
# the upper-cased name (or None), the default target (None keeps the key), and
# ordered variants (where, token, target) that override the default.
NORTH_FAMILY_REWRITES = [
    ("base", ("CHAMERA",), None, "CHAMERA", (("raw", "II", "CHAMERA-II"), ("raw", "III", "CHAMERA-III"))),
    ("upper", ("FARAKKA-III",), None, "FARAKKA-III", ()),
    ("base", ("FARAKKA",), None, "FARAKKA", ()),
    ("base", ("KAHALGAON",), None, None, (("base", "1", "KAHALGAON1"), ("base", "I", "KAHALGAON1"), ("base", "II", "KAHALGAON-II"))),
    ("base", ("GANDHAR",), None, "GANDHAR", ()),
    ("base", ("KAWAS",), None, "KAWAS", ()),
    ("base", ("KAKRAPAR",), None, "KAKRAPAR", ()),
    ("base", ("KAIGA",), None, "KAIGA", ()),
    ("base", ("KUNDANKULAM",), None, "KUNDANKULAM", ()),
    ("base", ("MADRAS",), "ATOMIC", "MADRAS", ()),
    ("base", ("NEYVELI", "NLC"), None, "NLC", ()),
    ("base", ("SIMHADRI",), None, "SIMHADRI", (("base", "II", "SIMHADRI-II"),)),
    ("base", ("RAMAGUNDAM", "RAAMAGUNDAM"), None, "RAMAGUNDAM", ()),
    ("base", ("KORBA",), None, "KORBA", ()),
    ("base", ("SIPAT",), None, "SIPAT", ()),
    ("base", ("SASAN",), None, "SASAN", ()),
    ("base", ("GADARWARA",), None, "GADARWARA", ()),
    ("base", ("KHARGONE",), None, "KHARGONE-I", ()),
    ("base", ("MOUDA",), None, "MOUDA", ()),
    ("base", ("SOLAPUR",), None, "SOLAPUR", ()),
    ("base", ("DARLIPALI",), None, "DARLIPALI", ()),
    ("base", ("LARA",), None, "LARA-I", ()),
    ("base", ("BONGAIGAON",), None, "BONGAIGAON", ()),
    ("base", ("KAMENG",), None, "KAMENG", ()),
    ("base", ("MANGDECHU",), None, "MANGDECHU", ()),
    ("base", ("BARH",), None, "BARH-I", ()),
    ("base", ("NABINAGAR",), None, "NABINAGAR", ()),
    ("base", ("MUNDRA",), None, "MUNDRA_UMPP", ()),
    ("base", ("KUDGI",), None, "KUDGI", ()),
    ("base", ("VTPS",), None, "VTPS", ()),
    ("base", ("TALA",), None, "TALA", ()),
    ("base", ("TALCHER",), None, "TALCHER", ()),
    ("base", ("TARAPUR",), None, "TARAPUR", ()),
    ("base", ("TELANGANA",), None, "TELANGANASTPP", ()),
    ("base", ("VIDHYACHAL",), None, "VIDHYACHAL", ()),
    ("base", ("VINDHYACHAL",), None, "VINDHYACHAL", ()),
]

# ---------------------------------------------------------------------------
# East geography: station key -> state, in the mapper's listed order.
EAST_STATIONS = [
    ("BSPHCL", "Bihar"),
    ("BIHAR", "Bihar"),
    ("BSEB", "Bihar"),
    ("DVC", "Multi-State"),
    ("DAMODAR", "Multi-State"),
    ("WBSEB", "West Bengal"),
    ("WBSETCL", "West Bengal"),
    ("WEST BENGAL", "West Bengal"),
    ("JSEB", "Jharkhand"),
    ("JBVNL", "Jharkhand"),
    ("JHARKHAND", "Jharkhand"),
    ("OPGC", "Odisha"),
    ("OHPC", "Odisha"),
    ("GRIDCO", "Odisha"),
    ("ODISHA", "Odisha"),
    ("SPDC", "Sikkim"),
    ("SIKKIM", "Sikkim"),
    ("NTPC FARAKKA", "West Bengal"),
    ("NTPC KAHALGAON", "Bihar"),
    ("NTPC TALCHER", "Odisha"),
    ("FARAKKA", "West Bengal"),
    ("KAHALGAON", "Bihar"),
    ("TALCHER", "Odisha"),
    ("MEJIA TPS", "West Bengal"),
    ("KOLAGHAT TPS", "West Bengal"),
    ("BAKRESWAR TPS", "West Bengal"),
    ("BANDEL TPS", "West Bengal"),
    ("DURGAPUR TPS", "West Bengal"),
    ("SANTALDIH TPS", "West Bengal"),
    ("TENUGHAT", "Jharkhand"),
    ("PATRATU", "Jharkhand"),
    ("BOKARO", "Jharkhand"),
    ("MUZAFFARPUR", "Bihar"),
    ("BARAUNI", "Bihar"),
    ("KANTI", "Bihar"),
    ("TSTPS", "Odisha"),
    ("KANIHA", "Odisha"),
    ("IB", "Odisha"),
]

# East state -> regional group.
EAST_GROUPS = [
    ("Bihar", "Eastern Plains"),
    ("West Bengal", "Eastern Plains"),
    ("Jharkhand", "Eastern Plateau"),
    ("Odisha", "Eastern Coastal"),
    ("Sikkim", "Eastern Hills"),
    ("Multi-State", "Multi-State"),
]

# East name suffixes; each is removed in turn when the name ends with it.
EAST_SUFFIXES = [" TPS", " STPS", " TPP", " HEP", " GPS", " STP", " PS", " LTD", " LIMITED"]

# East state keywords, tried in order when no station key matches.
EAST_STATE_KEYWORDS = [
    ("Bihar", ["BIHAR", "BSPHCL", "BSEB"]),
    ("West Bengal", ["BENGAL", "WB", "WBSEB"]),
    ("Jharkhand", ["JHARKHAND", "JSEB", "JBVNL"]),
    ("Odisha", ["ODISHA", "ORISSA", "OPGC", "OHPC"]),
    ("Sikkim", ["SIKKIM", "SPDC"]),
    ("Multi-State", ["DVC", "DAMODAR"]),
]

# ---------------------------------------------------------------------------
# West geography: station key -> (state, group), in the mapper's listed order.
WEST_STATIONS = [
    ("GSECL", "Gujarat", "Western Coastal"),
    ("GUVNL", "Gujarat", "Western Coastal"),
    ("GPEC", "Gujarat", "Western Coastal"),
    ("GTPS", "Gujarat", "Western Coastal"),
    ("KLTPS", "Gujarat", "Western Coastal"),
    ("WCTPS", "Gujarat", "Western Coastal"),
    ("UNOSUGEN", "Gujarat", "Western Coastal"),
    ("KAWAS", "Gujarat", "Western Coastal"),
    ("GANDHAR", "Gujarat", "Western Coastal"),
    ("SABARMATI", "Gujarat", "Western Coastal"),
    ("ACBIL", "Gujarat", "Western Coastal"),
    ("MAHAGENCO", "Maharashtra", "Western Plateau"),
    ("MSEDCL", "Maharashtra", "Western Plateau"),
    ("TATA POWER", "Maharashtra", "Western Plateau"),
    ("RELIANCE", "Maharashtra", "Western Plateau"),
    ("ADANI", "Maharashtra", "Western Plateau"),
    ("KORADI", "Maharashtra", "Western Plateau"),
    ("CHANDRAPUR", "Maharashtra", "Western Plateau"),
    ("NASHIK", "Maharashtra", "Western Plateau"),
    ("BHIRA", "Maharashtra", "Western Plateau"),
    ("TARAPUR", "Maharashtra", "Western Coastal"),
    ("MSPGCL", "Maharashtra", "Western Plateau"),
    ("MPPGCL", "Madhya Pradesh", "Central Plateau"),
    ("MPPMCL", "Madhya Pradesh", "Central Plateau"),
    ("SASAN", "Madhya Pradesh", "Central Plateau"),
    ("VINDHYACHAL", "Madhya Pradesh", "Central Plateau"),
    ("SATPURA", "Madhya Pradesh", "Central Plateau"),
    ("AMARKANTAK", "Madhya Pradesh", "Central Plateau"),
    ("SHREE SINGAJI", "Madhya Pradesh", "Central Plateau"),
    ("MPPTCL", "Madhya Pradesh", "Central Plateau"),
    ("CSPDCL", "Chhattisgarh", "Central Plateau"),
    ("NTPC SIPAT", "Chhattisgarh", "Central Plateau"),
    ("KORBA", "Chhattisgarh", "Central Plateau"),
    ("BHILAI", "Chhattisgarh", "Central Plateau"),
    ("CSPTCL", "Chhattisgarh", "Central Plateau"),
    ("RVUNL", "Rajasthan", "Western Desert"),
    ("RRVUNL", "Rajasthan", "Western Desert"),
    ("SURATGARH", "Rajasthan", "Western Desert"),
    ("CHHABRA", "Rajasthan", "Western Desert"),
    ("KALISINDH", "Rajasthan", "Western Desert"),
    ("BANSWARA", "Rajasthan", "Western Desert"),
    ("RSTPS", "Rajasthan", "Western Desert"),
    ("GEDA", "Goa", "Western Coastal"),
    ("DNH POWER", "Daman & Diu", "Western Coastal"),
    ("NTPC", "Multi-State", "Multi-State"),
    ("NHPC", "Multi-State", "Multi-State"),
    ("POWERGRID", "Multi-State", "Multi-State"),
    ("PGCIL", "Multi-State", "Multi-State"),
]

# West regional groups and their states, in listed order (first group listing a state wins).
WEST_GROUPS = [
    ("Western Coastal", ["Gujarat", "Maharashtra", "Goa", "Daman & Diu"]),
    ("Western Plateau", ["Maharashtra"]),
    ("Central Plateau", ["Madhya Pradesh", "Chhattisgarh"]),
    ("Western Desert", ["Rajasthan"]),
    ("Multi-State", ["Multi-State"]),
]

# West state keywords, tried in order when no station key matches.
WEST_STATE_KEYWORDS = [
    ("Gujarat", ["GUJ", "GUJARAT", "GSECL", "GUVNL", "KAWAS", "GANDHAR"]),
    ("Maharashtra", ["MAH", "MAHARASHTRA", "MSEDCL", "TATA", "KORADI", "CHANDRAPUR"]),
    ("Madhya Pradesh", ["MP", "MADHYA", "PRADESH", "MPPGCL", "VINDHYACHAL", "SATPURA"]),
    ("Chhattisgarh", ["CG", "CHHATTISGARH", "CSPDCL", "SIPAT", "KORBA"]),
    ("Rajasthan", ["RAJ", "RAJASTHAN", "RVUNL", "SURATGARH", "CHHABRA"]),
    ("Goa", ["GOA", "GEDA"]),
    ("Multi-State", ["NTPC", "NHPC", "POWERGRID", "PGCIL"]),
]

# ---------------------------------------------------------------------------
# North state-level row names (lower case): rows naming these are not stations.
NORTH_STATE_NAMES = [
    "delhi", "nct of delhi", "haryana", "punjab", "rajasthan", "uttar pradesh", "uttarakhand",
    "jammu", "jammu & kashmir", "jammu and kashmir", "jammu-kashmir", "j&k", "ladakh",
    "chandigarh", "himachal pradesh", "hp", "up", "uk", "jk", "dl", "hr", "pb", "rj",
    "state", "state total", "state-wise", "discom", "discoms", "utility", "distribution company",
]

# First-cell headers of north sheets whose rows name an entity.
NORTH_NAME_HEADERS = ["Stn_Name", "Entity_Name", "Area_Code", "Seb_Name"]

# North sheet column priorities.
NORTH_DATE_COLUMNS = [
    "Stn_DC_Date", "Stn_Gen_Date", "Entity_Date", "Stn_Ref_Date", "Stn_Contract_Date",
    "Frequency_Date", "Seb_Sch_Date", "Drawl_Date", "Date",
]
NORTH_STATION_COLUMNS = ["Stn_Name", "Station_Name", "Entity_Name", "Seb_Name", "Area_Code"]
NORTH_STATION_KEYWORDS = ["stn", "station", "entity"]

# North sheets and their routes.
NORTH_STATION_SHEETS = ["DC_Stations", "Act_Inj_Gen_Stations", "GS_Stations"]
NORTH_RATE_SHEETS = [("Normal_Rate", "Normal"), ("Reference_Rate", "Reference"), ("Contract_Rate", "Contract")]

# Header keywords scored when looking for a buried header row.
HEADER_KEYWORDS = [
    "stn_name", "station_name", "entity_name", "date", "time", "block", "freq", "frequency",
    "actual", "schedule", "deviation", "rate", "dc", "gen", "inj", "sras", "ui", "hpdam", "constituent",
]

# Stock banner phrases looked for in the first rows of a sheet.
BANNER_PHRASES = [
    "northern regional power committee", "----------", "==========", "*****", "power committee",
    "regional power", "load dispatch", "commercial data", "dsa data", "supporting data",
]
# Words that mark a short row as a banner.
BANNER_WORDS = ["committee", "regional", "power", "dispatch", "commercial"]
# Patterns used when a sheet's first rows teach nothing.
BANNER_DEFAULTS = ["northern regional power committee", "----------"]

# Anchor cells that mark a header row (compared trimmed, lower case).
ANCHOR_ANY_WITHIN_10 = ["time", "block", "date"]
ANCHOR_NAMES_WITHIN_5 = ["stn_name", "station_name", "entity_name"]

# ---------------------------------------------------------------------------
# South data-type rules over the lower-cased member name; first listed match wins.
SOUTH_DATA_TYPES = [
    ("dsm", "DSM"),
    ("rea", "REA"),
    ("sras", "SRAS"),
    ("tras", "TRAS"),
    ("mbas", "MBAS"),
    ("scuc", "SCUC"),
    ("srldc", "SRLDC"),
    ("meterwise", "METERWISE"),
    ("entitywise", "ENTITYWISE"),
    ("commercial", "COMMERCIAL"),
    ("schedule", "SCHEDULE"),
    ("actual", "ACTUAL"),
    ("px", "POWER_EXCHANGE"),
    ("rtm", "REAL_TIME_MARKET"),
    ("dam", "DAY_AHEAD_MARKET"),
    ("urs", "UNSCHEDULED_INTERCHANGE"),
    ("freq", "FREQUENCY"),
    ("rate", "RATE"),
    ("charges", "CHARGES"),
    ("ppa", "POWER_PURCHASE_AGREEMENT"),
    ("transmission", "TRANSMISSION"),
    ("renewable", "RENEWABLE"),
    ("solar", "SOLAR"),
    ("wind", "WIND"),
    ("thermal", "THERMAL"),
    ("hydro", "HYDRO"),
    ("nuclear", "NUCLEAR"),
    ("coal", "COAL"),
    ("gas", "GAS"),
    ("diesel", "DIESEL"),
]

# Northeast data types, tested in order as upper-case substrings of the member name.
NORTHEAST_DATA_TYPES = ["DSM", "SRAS", "TRAS", "SCUC", "FREQUENCY"]

# Built-in file-type rules (pattern, type); the longest matching pattern wins.
SOUTH_FILE_TYPES = [
    ("commercial", "commercial"),
    ("dsm", "dsm"),
    ("sras", "sras"),
    ("rea", "rea"),
    ("tras", "tras"),
    ("mbas", "mbas"),
    ("scuc", "scuc"),
    ("srldc", "srldc"),
    ("schedule", "schedule"),
    ("actual", "actual"),
    ("px", "power_exchange"),
    ("rtm", "real_time_market"),
    ("dam", "day_ahead_market"),
    ("urs", "unscheduled_interchange"),
    ("freq", "frequency"),
    ("rate", "rate"),
    ("charges", "charges"),
    ("ppa", "power_purchase_agreement"),
    ("transmission", "transmission"),
    ("renewable", "renewable"),
    ("solar", "solar"),
    ("wind", "wind"),
    ("thermal", "thermal"),
    ("hydro", "hydro"),
    ("nuclear", "nuclear"),
    ("coal", "coal"),
    ("gas", "gas"),
    ("diesel", "diesel"),
    ("unknown", "unknown"),
]

# Junk words: a south member whose name holds one of these as a whole token is no station data.
SOUTH_JUNK_WORDS = ["empty", "null", "zero", "blank", "test", "sample", "temp", "backup", "old", "archive", "copy"]

# Entity columns of multi-entity south files, first present wins.
SOUTH_ENTITY_COLUMNS = ["Entity", "Entity Name", "Constituents", "SRAS Provider", "Station", "Station Name", "Utility", "Name"]
# Entity values that are header echoes or pool totals (lower case substrings).
SOUTH_ENTITY_DROP = ["states/ut", "entity", "total amount to the pool"]

# South energy columns whose unit is decided by their median.
SOUTH_ENERGY_COLUMNS = ["Actual (MWH)", "Schedule (MWH)", "Deviation (MWH)"]

# Northeast sheet or member first words that are no station.
NORTHEAST_GENERIC_WORDS = ["DSM", "SRAS", "TRAS", "DATA", "FILE", "FREQUENCY"]

# Missing-value markers blanked in text exports.
MISSING_MARKERS = ["nan", "NaN", "None", "null", "<NA>"]

# Revision tags, tried in order; N follows the tag directly.
REVISION_TAGS = ["_r", "_rev", "_revision", "_v", "_version", "(r", "(rev"]

# North supporting-file name variants.
NORTH_BASE_NAMES = ["Supporting_files", "supporting_files", "SUPPORTING_FILES"]
NORTH_REVISION_SUFFIXES = ["", "_r1", "_r2", "_R1", "_rev1"]

# Region hints in file names when no region token is in the path.
REGION_NAME_HINTS = [
    ("supporting_files", "NRLDC"),
    ("sum1", "SRPC"),
    ("eastern", "ERLDC"),
    ("blockwise", "ERLDC"),
    ("data_file", "NERPC"),
]

# ---------------------------------------------------------------------------
# Column roles of south and northeast CSVs: (role, keywords, standard name),
# tried in order on the lower-cased header; the first role with a keyword
# found in the header wins.  Rates come before deviation so that
# "Deviation Rate (p/kWh)" is a rate, not an energy; frequency comes before
# actual so that "freq_act" is never taken for energy.
COLUMN_ROLES = [
    ("date", ["date"], "Date"),
    ("time", ["time"], "Time"),
    ("block", ["block"], "Block"),
    ("entity", ["entity", "constituent", "provider", "station", "utility", "name"], "Entity_Name"),
    ("frequency", ["freq"], "Frequency_Hz"),
    ("rate", ["rate", "p/kwh", "rs/mwh"], "Rate"),
    ("sras_up", ["sras up", "up (mwh)", "up (kwh)"], "SRAS_Up_MWh"),
    ("sras_down", ["sras down", "down (mwh)", "down (kwh)"], "SRAS_Down_MWh"),
    ("actual", ["actual", "_act"], "Actual_MWh"),
    ("schedule", ["schedule", "_sch"], "Schedule_MWh"),
    ("deviation", ["deviation", "_dev"], "Deviation_MWh"),
    ("payable", ["payable"], "DSM_Payable_Rs"),
    ("receivable", ["receivable"], "DSM_Receivable_Rs"),
    ("record_id", ["record_id", "record id"], "Record_ID"),
    ("remarks", ["remark"], "Remarks"),
]

# Kinds of south columns: (role, keywords, standard name), tried in order on
# the lower-cased header.  Roles without a name keep the header less its units.
COLUMN_CLASSES = [
    ("date_time", ["date", "time", "record_id", "timestamp"], "Date_Time"),
    ("frequency", ["freq", "frequency", "hz"], "Freq_Hz"),
    ("actual", ["actual", "_act", "generation"], "actual"),
    ("schedule", ["schedule", "_sch", "scheduled"], "schedule"),
    ("deviation", ["deviation", "ui", "drawal", "loss"], "deviation"),
    ("dsm_charges", ["under_drawl", "over_drawl", "postfacto", "final_charges", "payable", "receivable"], None),
    ("sras", ["sras_up", "sras_down", "net_energy", "energy_charges", "compensation", "incentive"], None),
    ("tras", ["tras_up", "tras_down", "total_charges_compensation"], None),
    ("entity", ["entity", "provider", "station", "name"], "Entity_Name"),
    ("meter", ["meter", "entitywise", "meterwise"], "Meter_Data"),
    ("commercial", ["market_rate", "weighted_average", "acprate", "rate"], None),
    ("transmission", ["transmission", "charges"], "Transmission_Charges_Rs"),
    ("ppa", ["ppa", "agreement"], "PPA_Data"),
    ("urs", ["urs", "unscheduled"], "URS_Data"),
    ("time_slot", ["time_slot", "block", "slot", "period", "minute"], "Time_Slot"),
]

# Words in south member names that tell the station.
SOUTH_UTILITIES = ["APTRANSCO", "KPTCL", "KSEB", "TSTRANSCO", "TNEB"]
SOUTH_DATASETS = {
    "commercial_actual_freq": "FREQUENCY_DATA",
    "commercial_actual_marketrate": "MARKET_RATE_DATA",
    "commercial_actual_meter_data_entitywise": "METER_DATA_ENTITY",
    "commercial_actual_meter_data_meterwise": "METER_DATA_METER",
    "commercial_actual_sras": "SRAS_DATA",
    "commercial_cleared_mbas_tras": "MBAS_TRAS_DATA",
    "commercial_dam_acprate": "DAM_ACP_RATE",
    "commercial_cepl_ppa_data": "CEPL_PPA_DATA",
    "commercial_curtailment_beneficiary": "CURTAILMENT_DATA",
}
SOUTH_SERVICES = ["dsm", "sras", "tras", "mbas", "rea", "scuc", "srldc"]
SOUTH_STATES = {
    "andhrapradesh": "STATE_AP",
    "karnataka": "STATE_KA",
    "kerala": "STATE_KL",
    "tamilnadu": "STATE_TN",
    "telangana": "STATE_TG",
}
SOUTH_PLANTS = [
    "simhadri", "rstps", "vallur", "ntpc", "kudgi", "nlc", "talcher", "amgreen", "adani", "adyah",
    "amplpvg", "ampltumk", "arpspl", "atb", "ath", "atk", "avdsol", "ayana", "betam", "jsw",
]

# North sheet types by words in the sheet's name, tried in order.
NORTH_SHEET_TYPES = [
    ("DC_Stations", ["dc_station", "dc_stations", "dcstation", "dcstations"]),
    ("GS_Stations", ["gs_station", "gs_stations", "gsstation", "gsstations"]),
    ("Act_Inj_Gen_Stations", ["act_inj_gen", "actinjgen", "actual_injection", "actualinjection"]),
    ("DSA_Week", ["dsa_week", "dsaweek", "dsa_", "week_"]),
    ("Rate_Data", ["rate", "normal_rate", "reference_rate", "contract_rate", "hpdam"]),
    ("Deviation_Charges", ["deviation", "deviation_charge", "ui_charge"]),
    ("SRAS", ["sras", "secondary_reserve"]),
    ("Solar_Availability", ["solar", "availability", "solar_avail"]),
    ("Frequency", ["freq", "frequency", "hz"]),
    ("Other_Station", ["station", "entity"]),
]
# These types are never state-level sheets.
NORTH_STATION_SHEET_TYPES = ["DC_Stations", "GS_Stations", "Act_Inj_Gen_Stations", "Other_Station"]
