"""Generic modelling operators over DataFrames, parameterised by column names."""
