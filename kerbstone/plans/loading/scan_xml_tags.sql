-- uses: lone_tags
SELECT doc, k, v FROM lone_tags
