-- uses: indexed
SELECT distribution, version, author, release FROM indexed
