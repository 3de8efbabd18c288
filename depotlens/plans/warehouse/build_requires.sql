-- uses: cleaned_requirements
SELECT * EXCLUDE (core) FROM cleaned_requirements
