"""Data sources: tables, landed files, the warehouse stage and the product API."""

# By default a stream skips a file that is a week older than the newest it has seen, such as one
# restored from a backup.
ANY_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
ALL_FILES_OPTIONS = {**ANY_FILE_AGE_OPTIONS, "recursiveFileLookup": "true"}
