"""The house-sale preset: the 81 source columns of a sale record and the 32 model features."""

from __future__ import annotations

from .spec import TableSpec

# The 81 source columns of a home-sale record in file order, with their declared types.
HOME_COLUMNS = (
    ("Id", "bigint"), ("MSSubClass", "int"), ("MSZoning", "string"), ("LotFrontage", "int"),
    ("LotArea", "int"), ("Street", "string"), ("Alley", "string"), ("LotShape", "string"),
    ("LandContour", "string"), ("Utilities", "string"), ("LotConfig", "string"),
    ("LandSlope", "string"), ("Neighborhood", "string"), ("Condition1", "string"),
    ("Condition2", "string"), ("BldgType", "string"), ("HouseStyle", "string"),
    ("OverallQual", "int"), ("OverallCond", "int"), ("YearBuilt", "int"), ("YearRemodAdd", "int"),
    ("RoofStyle", "string"), ("RoofMatl", "string"), ("Exterior1st", "string"),
    ("Exterior2nd", "string"), ("MasVnrType", "string"), ("MasVnrArea", "string"),
    ("ExterQual", "string"), ("ExterCond", "string"), ("Foundation", "string"),
    ("BsmtQual", "string"), ("BsmtCond", "string"), ("BsmtExposure", "string"),
    ("BsmtFinType1", "string"), ("BsmtFinSF1", "int"), ("BsmtFinType2", "string"),
    ("BsmtFinSF2", "int"), ("BsmtUnfSF", "int"), ("TotalBsmtSF", "int"), ("Heating", "string"),
    ("HeatingQC", "string"), ("CentralAir", "string"), ("Electrical", "string"),
    ("FirstFlrSF", "int"), ("SecondFlrSF", "int"), ("LowQualFinSF", "int"), ("GrLivArea", "int"),
    ("BsmtFullBath", "int"), ("BsmtHalfBath", "int"), ("FullBath", "int"), ("HalfBath", "int"),
    ("BedroomAbvGr", "int"), ("KitchenAbvGr", "int"), ("KitchenQual", "string"),
    ("TotRmsAbvGrd", "int"), ("Functional", "string"), ("Fireplaces", "int"),
    ("FireplaceQu", "string"), ("GarageType", "string"), ("GarageYrBlt", "int"),
    ("GarageFinish", "string"), ("GarageCars", "int"), ("GarageArea", "int"),
    ("GarageQual", "string"), ("GarageCond", "string"), ("PavedDrive", "string"),
    ("WoodDeckSF", "int"), ("OpenPorchSF", "int"), ("EnclosedPorch", "int"),
    ("ThreeSsnPorch", "int"), ("ScreenPorch", "int"), ("PoolArea", "int"), ("PoolQC", "string"),
    ("Fence", "string"), ("MiscFeature", "string"), ("MiscVal", "int"), ("MoSold", "int"),
    ("YrSold", "int"), ("SaleType", "string"), ("SaleCondition", "string"), ("SalePrice", "int"),
)

# The 32 model features in vector slot order: every integer attribute except LotFrontage,
# GarageYrBlt and MiscVal.
HOME_FEATURES = (
    "MSSubClass", "LotArea", "OverallQual", "OverallCond", "YearBuilt", "YearRemodAdd",
    "BsmtFinSF1", "BsmtFinSF2", "BsmtUnfSF", "TotalBsmtSF", "FirstFlrSF", "SecondFlrSF",
    "LowQualFinSF", "GrLivArea", "BsmtFullBath", "BsmtHalfBath", "FullBath", "HalfBath",
    "BedroomAbvGr", "KitchenAbvGr", "TotRmsAbvGrd", "Fireplaces", "GarageCars", "GarageArea",
    "WoodDeckSF", "OpenPorchSF", "EnclosedPorch", "ThreeSsnPorch", "ScreenPorch", "PoolArea",
    "MoSold", "YrSold",
)

# Few-valued features whose trees are fixed by definition (every split is a candidate).
COARSE_FEATURES = ("OverallQual", "GarageCars", "MoSold", "YrSold")

NEIGHBORHOOD = "Neighborhood"
LOADED_AT = "loaded_at"
SOURCE_FILE = "source_file"


def housing_spec() -> TableSpec:
    return TableSpec(columns=HOME_COLUMNS, key="Id", label="SalePrice", features=HOME_FEATURES)
