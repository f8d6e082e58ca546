"""Generic DataFrame operators that Spark lacks. None of them is specific to flights, events or claims."""
