-- uses: clean_index
SELECT * FROM clean_index
