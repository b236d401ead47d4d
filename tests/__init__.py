"""Library test suite. Set TEST_DATA_DIR to the folder containing sf0.001 and sf0.01."""
