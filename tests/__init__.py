"""Tests of the library; the input tables come from the folder named by TEST_DATA_DIR."""
