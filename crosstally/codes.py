"""Publisher codes and labels used by the jobs."""

from dataclasses import dataclass

# Filters for the cw series to load, and the sector that holds their grand total.
CW_DATA_SOURCE = "Climate Watch"
CW_GAS = "All GHG"
CW_GRAND_TOTAL = "Total including LUCF"

# Filters for the fao records to load: emission totals from the default methodology, expected in kilotons.
FAO_DOMAIN = "GT"
FAO_SOURCE = 3050
FAO_UNIT = "kt"
KILOTONS_PER_MEGATON = 1000

# fao element codes: all gases as CO2 equivalent; CO2, CH4 and N2O; fluorinated gases.
ALL_GASES = 723113
COMBUSTION_GASES = (7273, 724413, 724313)
F_GASES = 717815

# Published fao item codes.
FOOD_RETAIL = 6508
AGRIFOOD_TOTAL = 6518
INDUSTRY_TOTAL = 6817
WASTE_TOTAL = 6818
OTHER_EMISSIONS = 6819
ENERGY_TOTAL = 6821
ALL_SECTORS_TOTAL = 6825
AGRIFOOD_WASTE = 6991
AGRIFOOD_ENERGY = (6994, 6504, 6997, 6999, 6510, 6507, 6506, 6505, 6815)

# fao items derived during the load, and the note used to flag them.
RETAIL_ENERGY = 4000001
RETAIL_F_GASES = 4000002
ENERGY_REMAINDER = 5000001
INDUSTRY_REMAINDER = 5000002
WASTE_REMAINDER = 5000003
CALCULATED_NOTE = "Calculated entry"

# (item, element) pairs for the per-gas breakdown of food retail.
RETAIL_GAS_PAIRS = tuple(
    (FOOD_RETAIL, element) for element in (*COMBUSTION_GASES, F_GASES)
)

# Hierarchy levels: category total and component.
TOTAL_LEVEL = 1
COMPONENT_LEVEL = 2

# Categories of the sector (ipcc) hierarchy, and the root of the food system (fao) hierarchy.
AGRICULTURE = "A"
LAND_USE = "L"
MAIN_CATEGORIES = ("A", "E", "I", "L", "W")
AGRIFOOD_SYSTEMS = "A"

# Check statuses, and the maximum difference allowed after rounding.
OK = "OK"
NOT_OK = "NOT OK"
TOLERANCE = 0.02
GAP_DECIMALS = 2

# Delivery load statuses.
LOADED = "loaded"
EMPTY = "empty"
UNREADABLE = "unreadable"
REPEATED_KEY = "repeated_key"
HELD = "held"


@dataclass(frozen=True)
class Remainder:
    """The non-agricultural portion of a sector: its total minus the itemised components."""

    item: int
    total: int
    parts: tuple[int, ...]


REMAINDERS = (
    Remainder(ENERGY_REMAINDER, ENERGY_TOTAL, (*AGRIFOOD_ENERGY, RETAIL_ENERGY)),
    Remainder(INDUSTRY_REMAINDER, INDUSTRY_TOTAL, (RETAIL_F_GASES,)),
    Remainder(WASTE_REMAINDER, WASTE_TOTAL, (AGRIFOOD_WASTE,)),
)
