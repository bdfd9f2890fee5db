"""Plain text as a PDF file."""

from __future__ import annotations

import textwrap

# A4 in points, with a fixed-width font so that lines can be cut by characters.
WIDTH, HEIGHT, MARGIN, SIZE, LEADING = 595, 842, 50, 10, 14
LINE_CHARS, PAGE_LINES = int((WIDTH - 2 * MARGIN) / (0.6 * SIZE)), (HEIGHT - 2 * MARGIN) // LEADING


def _stream(lines: list[str]) -> bytes:
    # The font knows the characters of Windows-1252; others become question marks.
    shown = (line.encode("cp1252", "replace").replace(b"\\", b"\\\\").replace(b"(", b"\\(").replace(b")", b"\\)") for line in lines)
    text = b"".join(b"(%s) Tj T*\n" % line for line in shown)
    return b"BT /F1 %d Tf %d TL %d %d Td\n%sET" % (SIZE, LEADING, MARGIN, HEIGHT - MARGIN, text)


def text_pdf(title: str, paragraphs: list[str]) -> bytes:
    """A PDF with a title and paragraphs below it, on as many pages as they take. Equal input gives equal bytes."""
    lines = [line for text in (title, "", *paragraphs) for line in textwrap.wrap(text, LINE_CHARS) or [""]]
    pages = [lines[start : start + PAGE_LINES] for start in range(0, len(lines), PAGE_LINES)]
    kids = b" ".join(b"%d 0 R" % (4 + 2 * n) for n in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>", b"<< /Type /Pages /Count %d /Kids [%s] >>" % (len(pages), kids),
        b"<< /Type /Font /Subtype /Type1 /BaseFont /Courier /Encoding /WinAnsiEncoding >>"]
    for number, page in enumerate(pages):
        content = _stream(page)
        objects.append(b"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 %d %d] /Resources << /Font << /F1 3 0 R >> >> /Contents %d 0 R >>" % (
            WIDTH, HEIGHT, 5 + 2 * number))
        objects.append(b"<< /Length %d >>\nstream\n%s\nendstream" % (len(content), content))
    out, places = b"%PDF-1.4\n", []
    for number, body in enumerate(objects, 1):
        places.append(len(out))
        out += b"%d 0 obj\n%s\nendobj\n" % (number, body)
    table = b"".join(b"%010d 00000 n \n" % place for place in places)
    return out + b"xref\n0 %d\n0000000000 65535 f \n%strailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (
        len(objects) + 1, table, len(objects) + 1, len(out))
