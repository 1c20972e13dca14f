-- uses: deidentify_full
FROM deidentify_full
