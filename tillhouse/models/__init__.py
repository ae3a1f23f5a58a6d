"""Sales, stock and catalog models. Only their few parameters are collected to the driver."""
